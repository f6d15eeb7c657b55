-- Pairs of items in one basket, by a join of each basket with itself.
WITH goods AS (
    SELECT DISTINCT i.company, i.name AS basket, l.item_code AS item
    FROM sales_invoices i JOIN sales_invoice_items l ON l.parent = i.name
    WHERE i.docstatus = 1 AND NOT i.is_return),
shops AS (SELECT company, count(DISTINCT basket) AS n FROM goods GROUP BY ALL),
items AS (SELECT company, item, count(*) AS n FROM goods GROUP BY ALL),
pairs AS (
    SELECT a.company, a.item AS item_a, b.item AS item_b, count(*) AS n
    FROM goods a JOIN goods b ON b.basket = a.basket AND b.company = a.company AND b.item > a.item GROUP BY ALL)
SELECT p.company, p.item_a, p.item_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       p.n::DOUBLE * s.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN shops s ON s.company = p.company
JOIN items a ON a.company = p.company AND a.item = p.item_a
JOIN items b ON b.company = p.company AND b.item = p.item_b
