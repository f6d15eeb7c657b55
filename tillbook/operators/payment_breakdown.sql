-- Each company-day's sales split by exact payment label; anything else is cash.
SELECT company, posting_date,
       coalesce(sum(CASE WHEN payment_method IN ('Mobile Money', 'Bank Transfer', 'Credit')
                         THEN NULL ELSE grand_total END), 0) AS cash_collected,
       coalesce(sum(CASE WHEN payment_method = 'Mobile Money' THEN grand_total END), 0)
           AS mobile_money_collected,
       coalesce(sum(CASE WHEN payment_method = 'Bank Transfer' THEN grand_total END), 0)
           AS bank_collected,
       coalesce(sum(CASE WHEN payment_method = 'Credit' THEN grand_total END), 0) AS credit_given
FROM (SELECT DISTINCT name, company, posting_date, grand_total, payment_method
      FROM sales_invoices WHERE docstatus = 1)
GROUP BY company, posting_date
