-- The item with the highest quantity per company and day, smallest code on ties.
WITH heads AS (SELECT DISTINCT name, company, posting_date FROM sales_invoices WHERE docstatus = 1),
     items AS (SELECT DISTINCT name, parent, item_code, item_name, qty FROM sales_invoice_items),
     per_item AS (
        SELECT h.company, h.posting_date, l.item_code, min(l.item_name) AS item_name,
               sum(l.qty) AS quantity
        FROM items l JOIN heads h ON l.parent = h.name
        GROUP BY 1, 2, 3)
SELECT company, posting_date, item_code, item_name, quantity AS total_quantity
FROM per_item
QUALIFY row_number() OVER (PARTITION BY company, posting_date
                           ORDER BY quantity DESC, item_code) = 1
