-- Markup over cost to two places (ties up), else the stored value.
SELECT name AS item_code,
       CASE WHEN standard_rate > 0 AND valuation_rate > 0
            THEN floor((CAST(standard_rate AS DOUBLE) - CAST(valuation_rate AS DOUBLE))
                       / CAST(valuation_rate AS DOUBLE) * 100.0 * 100.0 + 0.5) / 100.0
            ELSE profit_margin END AS profit_margin
FROM item_catalog
