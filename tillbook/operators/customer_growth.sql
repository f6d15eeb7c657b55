-- Buyers before and up to each company-month, walk-in excluded.
WITH periods AS (
    SELECT c.name AS company, CAST(m.generate_series AS DATE) AS from_date,
           CAST(last_day(m.generate_series) AS DATE) AS to_date
    FROM companies c,
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) m),
heads AS (SELECT DISTINCT name, company, customer, posting_date FROM sales_invoices
          WHERE docstatus = 1 AND customer IS NOT NULL AND customer <> 'Walk-in Customer')
SELECT p.company, p.from_date, p.to_date,
       count(DISTINCT CASE WHEN h.posting_date < p.from_date THEN h.customer END) AS customers_start,
       count(DISTINCT h.customer) AS customers_end,
       greatest(count(DISTINCT h.customer)
                - count(DISTINCT CASE WHEN h.posting_date < p.from_date THEN h.customer END), 0)
           AS new_customers
FROM periods p LEFT JOIN heads h ON h.company = p.company AND h.posting_date <= p.to_date
GROUP BY 1, 2, 3
