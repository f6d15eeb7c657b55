-- Customers labelled owing, clear or none from their credit totals.
WITH heads AS (SELECT DISTINCT name, customer, grand_total, outstanding_amount
               FROM sales_invoices WHERE docstatus = 1),
     totals AS (
        SELECT c.name AS customer, coalesce(sum(h.outstanding_amount), 0) AS outstanding,
               coalesce(sum(h.grand_total), 0) AS total_purchases, count(h.name) AS invoice_count
        FROM customers c LEFT JOIN heads h ON h.customer = c.name
        GROUP BY c.name)
SELECT customer,
       CASE WHEN outstanding > 0 THEN 'owing' WHEN total_purchases > 0 THEN 'clear'
            ELSE 'none' END AS credit_status,
       outstanding, total_purchases, invoice_count
FROM totals
