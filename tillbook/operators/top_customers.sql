-- The 100 biggest buyers among customers whose name contains 'be', case ignored.
WITH heads AS (SELECT DISTINCT name, customer, posting_date, grand_total, outstanding_amount
               FROM sales_invoices WHERE docstatus = 1),
     matches AS (
        SELECT c.name AS customer, c.customer_name, c.mobile_no AS phone,
               count(h.name) AS total_invoices,
               coalesce(sum(h.grand_total), 0) AS total_purchases,
               coalesce(sum(h.outstanding_amount), 0) AS outstanding_credit,
               max(h.posting_date) AS last_purchase
        FROM customers c LEFT JOIN heads h ON h.customer = c.name
        WHERE c.customer_name ILIKE '%be%'
        GROUP BY c.name, c.customer_name, c.mobile_no)
SELECT CAST(row_number() OVER (ORDER BY total_purchases DESC, customer ASC) AS INTEGER) AS rank,
       customer, customer_name, phone, total_invoices, total_purchases, outstanding_credit,
       last_purchase
FROM matches
ORDER BY total_purchases DESC, customer ASC
LIMIT 100
