-- Cost of goods sold and units sold per company-month.
WITH periods AS (
    SELECT c.name AS company, CAST(m.generate_series AS DATE) AS from_date,
           CAST(last_day(m.generate_series) AS DATE) AS to_date
    FROM companies c,
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) m),
heads AS (SELECT DISTINCT name, company, posting_date FROM sales_invoices WHERE docstatus = 1),
lines AS (SELECT DISTINCT l.name, h.company, h.posting_date, l.qty, l.valuation_rate
          FROM sales_invoice_items l JOIN heads h ON l.parent = h.name)
SELECT p.company, p.from_date, p.to_date,
       coalesce(sum(l.valuation_rate * l.qty), 0) AS cogs,
       CAST(trunc(coalesce(sum(l.qty), 0)) AS BIGINT) AS units_sold
FROM periods p LEFT JOIN lines l
     ON l.company = p.company AND l.posting_date BETWEEN p.from_date AND p.to_date
GROUP BY 1, 2, 3
