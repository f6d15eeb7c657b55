-- The 50 low bins furthest below their reorder point.
WITH low AS (
    SELECT b.item_code, b.warehouse, i.item_name, b.actual_qty, i.reorder_point
    FROM bins b JOIN item_catalog i ON i.name = b.item_code
    WHERE NOT i.disabled AND i.is_stock_item AND i.reorder_point > 0
      AND b.actual_qty <= i.reorder_point)
SELECT CAST(row_number() OVER (ORDER BY actual_qty - reorder_point, item_code, warehouse)
            AS INTEGER) AS rank,
       item_code, item_name, actual_qty, reorder_point, warehouse
FROM low
ORDER BY actual_qty - reorder_point, item_code, warehouse
LIMIT 50
