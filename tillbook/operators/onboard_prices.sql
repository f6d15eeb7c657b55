-- Selling prices of starter products priced above zero.
WITH slots AS (
    SELECT c.name AS company, s.slot,
           regexp_replace(s.item_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS item_name,
           s.price
    FROM companies c,
         LATERAL (VALUES (1, c.item_1_name, c.item_1_price), (2, c.item_2_name, c.item_2_price),
                         (3, c.item_3_name, c.item_3_price), (4, c.item_4_name, c.item_4_price),
                         (5, c.item_5_name, c.item_5_price)) s(slot, item_name, price)
    WHERE c.setup_completed_at IS NOT NULL)
SELECT company, item_name, 'Standard Selling' AS price_list, 'ETB' AS currency, true AS selling,
       arg_min(price, slot) AS price_list_rate
FROM slots
WHERE item_name IS NOT NULL AND item_name <> '' AND coalesce(price, 0) > 0
GROUP BY company, item_name
