-- Per customer and shop totals; customers who never bought keep one row.
WITH heads AS (SELECT DISTINCT name, company, customer, posting_date, grand_total,
                      outstanding_amount
               FROM sales_invoices WHERE docstatus = 1)
SELECT c.name AS customer, h.company, c.mobile_no AS phone, count(h.name) AS total_invoices,
       coalesce(sum(h.grand_total), 0) AS total_purchases,
       coalesce(sum(h.outstanding_amount), 0) AS outstanding_credit,
       max(h.posting_date) AS last_purchase
FROM customers c LEFT JOIN heads h ON h.customer = c.name
GROUP BY c.name, h.company, c.mobile_no
