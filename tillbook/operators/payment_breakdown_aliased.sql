-- Payment breakdown with the long mobile-money label counted as mobile money.
WITH heads AS (
    SELECT DISTINCT name, company, posting_date, grand_total,
           CASE WHEN payment_method = 'Mobile Money (Telebirr / CBE Birr)' THEN 'Mobile Money'
                ELSE payment_method END AS method
    FROM sales_invoices WHERE docstatus = 1)
SELECT company, posting_date,
       coalesce(sum(CASE WHEN method IN ('Mobile Money', 'Bank Transfer', 'Credit')
                         THEN NULL ELSE grand_total END), 0) AS cash_collected,
       coalesce(sum(CASE WHEN method = 'Mobile Money' THEN grand_total END), 0)
           AS mobile_money_collected,
       coalesce(sum(CASE WHEN method = 'Bank Transfer' THEN grand_total END), 0) AS bank_collected,
       coalesce(sum(CASE WHEN method = 'Credit' THEN grand_total END), 0) AS credit_given
FROM heads
GROUP BY company, posting_date
