-- Quantity sold per company, day and item code on submitted invoices.
WITH heads AS (SELECT DISTINCT name, company, posting_date FROM sales_invoices WHERE docstatus = 1),
     items AS (SELECT DISTINCT name, parent, item_code, item_name, qty FROM sales_invoice_items)
SELECT h.company, h.posting_date, l.item_code, min(l.item_name) AS item_name,
       sum(l.qty) AS quantity, count(*) AS line_count
FROM items l JOIN heads h ON l.parent = h.name
GROUP BY 1, 2, 3
