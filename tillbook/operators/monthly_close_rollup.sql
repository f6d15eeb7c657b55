-- Days closed from invoices entered in time, summed by month and compared with all submitted invoices.
WITH heads AS (
    SELECT DISTINCT name, company, posting_date, grand_total, payment_method,
           CAST(timezone('UTC', creation) AS DATE) <= posting_date AS in_time
    FROM sales_invoices
    WHERE docstatus = 1 AND company IN (SELECT name FROM companies WHERE NOT is_group)),
sold AS (
    SELECT h.company, h.posting_date, CAST(trunc(sum(l.qty)) AS BIGINT) AS items
    FROM (SELECT DISTINCT name, parent, qty FROM sales_invoice_items) l JOIN heads h ON h.name = l.parent AND h.in_time
    GROUP BY ALL),
created AS (SELECT CAST(timezone('UTC', creation) AS DATE) AS day, count(*) AS customers FROM customers GROUP BY 1),
days AS (
    SELECT h.company, h.posting_date, sum(h.grand_total) AS sales, count(*) AS invoices,
           sum(CASE WHEN h.payment_method = 'Mobile Money' THEN h.grand_total ELSE 0 END) AS mobile,
           sum(CASE WHEN h.payment_method = 'Bank Transfer' THEN h.grand_total ELSE 0 END) AS bank,
           sum(CASE WHEN h.payment_method = 'Credit' THEN h.grand_total ELSE 0 END) AS credit
    FROM heads h WHERE h.in_time GROUP BY ALL),
closed AS (
    SELECT d.company, date_trunc('month', d.posting_date) AS month, count(*) AS days, sum(d.sales) AS sales,
           sum(d.invoices) AS invoices, sum(coalesce(s.items, 0)) AS items, sum(coalesce(c.customers, 0)) AS customers,
           sum(d.mobile) AS mobile, sum(d.bank) AS bank, sum(d.credit) AS credit
    FROM days d LEFT JOIN sold s USING (company, posting_date) LEFT JOIN created c ON c.day = d.posting_date
    GROUP BY ALL),
months AS (
    SELECT company, date_trunc('month', posting_date) AS month, sum(grand_total) AS sales, count(*) FILTER (NOT in_time) AS late
    FROM heads GROUP BY ALL)
SELECT m.company, CAST(m.month AS DATE) AS month, coalesce(c.days, 0) AS closed_days, coalesce(c.sales, 0) AS total_sales,
       coalesce(c.invoices, 0) AS total_invoices, coalesce(c.items, 0) AS total_items_sold,
       coalesce(c.customers, 0) AS new_customers, coalesce(c.sales - c.mobile - c.bank - c.credit, 0) AS cash_collected,
       coalesce(c.mobile, 0) AS mobile_money_collected, coalesce(c.bank, 0) AS bank_collected,
       coalesce(c.credit, 0) AS credit_given, m.sales AS monthly_sales, m.sales - coalesce(c.sales, 0) AS missing_sales,
       m.late AS missing_invoices, m.late = 0 AND m.sales = coalesce(c.sales, 0) AS matches
FROM months m LEFT JOIN closed c USING (company, month)
