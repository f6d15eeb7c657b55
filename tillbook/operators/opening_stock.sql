-- Opening stock of starter slots with a positive quantity into the default warehouse.
WITH slots AS (
    SELECT c.name AS company, c.shop_type, s.slot,
           regexp_replace(s.item_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_name,
           s.qty
    FROM companies c,
         LATERAL (VALUES (1, c.item_1_name, c.item_1_qty), (2, c.item_2_name, c.item_2_qty),
                         (3, c.item_3_name, c.item_3_qty), (4, c.item_4_name, c.item_4_qty),
                         (5, c.item_5_name, c.item_5_qty)) s(slot, item_name, qty)
    WHERE c.setup_completed_at IS NOT NULL),
wh AS (SELECT company, min(name) AS warehouse FROM warehouses
       WHERE NOT is_group AND NOT disabled
         AND (lower(warehouse_name) LIKE 'stores%' OR lower(warehouse_name) LIKE 'main%')
       GROUP BY company)
SELECT s.company, CAST(s.slot AS INTEGER) AS slot, s.item_name,
       'Material Receipt' AS stock_entry_type, w.warehouse AS t_warehouse,
       CAST(s.qty AS DECIMAL(18,3)) AS qty, CAST(0 AS DECIMAL(18,2)) AS basic_rate
FROM slots s JOIN wh w ON w.company = s.company
WHERE s.item_name IS NOT NULL AND s.item_name <> '' AND coalesce(s.qty, 0) > 0
