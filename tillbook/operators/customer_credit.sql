-- Purchase and credit totals per customer across all shops.
WITH heads AS (SELECT DISTINCT name, customer, posting_date, grand_total, outstanding_amount
               FROM sales_invoices WHERE docstatus = 1)
SELECT c.name AS customer, coalesce(sum(h.outstanding_amount), 0) AS outstanding,
       count(h.name) AS invoice_count, coalesce(sum(h.grand_total), 0) AS total_purchases,
       max(h.posting_date) AS last_purchase
FROM customers c LEFT JOIN heads h ON h.customer = c.name
GROUP BY c.name
