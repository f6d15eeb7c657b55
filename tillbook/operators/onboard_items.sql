-- Catalogue items from each shop's starter slots, one per distinct trimmed name.
WITH slots AS (
    SELECT c.name AS company, c.shop_type, s.slot,
           regexp_replace(s.item_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_name,
           s.qty
    FROM companies c,
         LATERAL (VALUES (1, c.item_1_name, c.item_1_qty), (2, c.item_2_name, c.item_2_qty),
                         (3, c.item_3_name, c.item_3_qty), (4, c.item_4_name, c.item_4_qty),
                         (5, c.item_5_name, c.item_5_qty)) s(slot, item_name, qty)
    WHERE c.setup_completed_at IS NOT NULL)
SELECT company, item_name, CAST(min(slot) AS INTEGER) AS slot, 'Products' AS item_group,
       'Nos' AS stock_uom, true AS is_stock_item,
       CASE any_value(shop_type) WHEN 'Grocery' THEN 'Food' WHEN 'Restaurant' THEN 'Food'
            WHEN 'Hardware' THEN 'Household' WHEN 'Pharmacy' THEN 'Medicine'
            WHEN 'Electronics' THEN 'Electronics' WHEN 'Clothing' THEN 'Clothing'
            ELSE 'Other' END AS category
FROM slots
WHERE item_name IS NOT NULL AND item_name <> ''
GROUP BY company, item_name
