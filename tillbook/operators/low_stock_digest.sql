-- First five bins of the low-stock report and how many more follow.
WITH low AS (
    SELECT b.item_code, i.item_name, b.actual_qty, i.reorder_point, b.warehouse
    FROM bins b JOIN item_catalog i ON i.name = b.item_code
    WHERE NOT i.disabled AND i.is_stock_item AND i.reorder_point > 0
      AND b.actual_qty <= i.reorder_point),
report AS (
    SELECT *, row_number() OVER (ORDER BY actual_qty - reorder_point, item_code, warehouse) AS rank
    FROM low QUALIFY rank <= 50),
digest AS (
    SELECT list(struct_pack(item_code := item_code, item_name := item_name,
                            actual_qty := actual_qty, reorder_point := reorder_point,
                            warehouse := warehouse) ORDER BY rank)
               FILTER (WHERE rank <= 5) AS first_items,
           greatest(count(*) - 5, 0) AS more_count
    FROM report HAVING count(*) > 0)
SELECT * FROM digest
