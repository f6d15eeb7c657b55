-- Each company's smallest enabled non-group Stores or Main warehouse.
SELECT c.name AS company, min(w.name) AS warehouse
FROM companies c
LEFT JOIN warehouses w
       ON w.company = c.name AND NOT w.is_group AND NOT w.disabled
      AND (lower(w.warehouse_name) LIKE 'stores%' OR lower(w.warehouse_name) LIKE 'main%')
GROUP BY c.name
