-- Enabled customers with totals over all shops, biggest buyers first.
WITH heads AS (SELECT DISTINCT name, customer, posting_date, grand_total, outstanding_amount
               FROM sales_invoices WHERE docstatus = 1)
SELECT c.name AS customer, c.mobile_no AS phone, count(h.name) AS total_invoices,
       coalesce(sum(h.grand_total), 0) AS total_purchases,
       coalesce(sum(h.outstanding_amount), 0) AS outstanding_credit,
       max(h.posting_date) AS last_purchase, 'ETB' AS currency
FROM customers c LEFT JOIN heads h ON h.customer = c.name
WHERE NOT c.disabled
GROUP BY c.name, c.mobile_no
ORDER BY total_purchases DESC, customer ASC
