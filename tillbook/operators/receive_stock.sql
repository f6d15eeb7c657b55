-- Every bin before and after booking the submitted purchase receipts.
WITH places AS (SELECT name, company, is_group FROM warehouses),
defaults AS (
    SELECT company, min(name) AS warehouse FROM warehouses
    WHERE NOT is_group AND NOT disabled AND (warehouse_name ILIKE 'Stores%' OR warehouse_name ILIKE 'Main%')
    GROUP BY company),
receipts AS (
    SELECT r.items, coalesce(CASE WHEN regexp_full_match(r.company, '\s*') THEN NULL ELSE r.company END, p.company) AS company,
           CASE WHEN regexp_full_match(r.warehouse, '\s*') THEN NULL ELSE r.warehouse END AS warehouse
    FROM purchase_receipts r LEFT JOIN places p ON p.name = r.warehouse
    WHERE r.docstatus = 1),
entries AS (
    SELECT coalesce(r.warehouse, d.warehouse) AS warehouse, unnest(r.items) AS item
    FROM receipts r LEFT JOIN defaults d ON d.company = r.company),
booked AS (
    SELECT e.item.item_code AS item_code, e.warehouse, sum(coalesce(e.item.qty, 0)) AS qty
    FROM entries e JOIN places p ON p.name = e.warehouse AND NOT p.is_group
    JOIN item_catalog c ON c.name = e.item.item_code AND c.is_stock_item
    GROUP BY ALL)
SELECT coalesce(b.item_code, k.item_code) AS item_code, coalesce(b.warehouse, k.warehouse) AS warehouse,
       coalesce(b.actual_qty, 0) AS previous_qty, coalesce(k.qty, 0) AS received_qty,
       coalesce(b.actual_qty, 0) + coalesce(k.qty, 0) AS actual_qty
FROM bins b FULL JOIN booked k ON k.item_code = b.item_code AND k.warehouse = b.warehouse
