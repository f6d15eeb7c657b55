-- Low bins with their shortage, sales of 30 days and the item's last purchase.
WITH low AS (
    SELECT b.item_code, b.warehouse, c.item_name, c.reorder_point - b.actual_qty AS shortage
    FROM bins b JOIN item_catalog c ON c.name = b.item_code
    WHERE c.is_stock_item AND NOT c.disabled AND c.reorder_point > 0 AND b.actual_qty <= c.reorder_point),
sold AS (
    SELECT l.item_code, l.warehouse, sum(l.qty) AS qty
    FROM (SELECT DISTINCT name, parent, item_code, warehouse, qty FROM sales_invoice_items) l
    JOIN (SELECT DISTINCT name FROM sales_invoices
          WHERE docstatus = 1 AND posting_date BETWEEN DATE '2025-06-08' AND DATE '2025-07-07') i ON i.name = l.parent
    GROUP BY ALL),
bought AS (
    SELECT p.name, p.supplier, p.posting_date, n.pos, p.items[n.pos].item_code AS item_code, p.items[n.pos].rate AS rate
    FROM purchase_invoices p, LATERAL (SELECT unnest(range(1, len(p.items) + 1)) AS pos) n
    WHERE p.docstatus = 1 AND NOT p.is_return),
last AS (
    SELECT * FROM bought
    QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY posting_date DESC, name DESC, pos DESC) = 1)
SELECT low.item_code, low.warehouse, low.item_name, w.company, low.shortage,
       coalesce(sold.qty, 0) AS sold_30_days, last.supplier AS last_supplier, last.rate AS last_rate,
       last.posting_date AS last_purchase
FROM low
LEFT JOIN warehouses w ON w.name = low.warehouse
LEFT JOIN sold ON sold.item_code = low.item_code AND sold.warehouse = low.warehouse
LEFT JOIN last ON last.item_code = low.item_code
