-- Bins at or below their item's reorder point.
WITH low AS (
    SELECT b.item_code, b.warehouse, i.item_name, b.actual_qty, i.reorder_point
    FROM bins b JOIN item_catalog i ON i.name = b.item_code
    WHERE NOT i.disabled AND i.is_stock_item AND i.reorder_point > 0
      AND b.actual_qty <= i.reorder_point)
SELECT * FROM low
