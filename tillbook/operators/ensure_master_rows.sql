-- Seed rows missing from the customers' values.
SELECT s.dimension, s.name
FROM (VALUES ('customer', 'Walk-in Customer'), ('customer_group', 'Individual'),
             ('territory', 'All Territories')) s(dimension, name)
WHERE NOT EXISTS (
    SELECT 1 FROM customers c
    WHERE (s.dimension = 'customer' AND c.name = s.name)
       OR (s.dimension = 'customer_group' AND c.customer_group = s.name)
       OR (s.dimension = 'territory' AND c.territory = s.name))
