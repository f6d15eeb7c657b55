-- Stock on hand valued at the catalogue's rate.
SELECT coalesce(sum(b.actual_qty * i.valuation_rate), 0) AS inventory
FROM bins b JOIN item_catalog i ON i.name = b.item_code
WHERE i.is_stock_item AND NOT i.disabled
