-- Net revenue and order count per company-month.
WITH periods AS (
    SELECT c.name AS company, CAST(m.generate_series AS DATE) AS from_date,
           CAST(last_day(m.generate_series) AS DATE) AS to_date
    FROM companies c,
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) m),
heads AS (SELECT DISTINCT name, company, posting_date, net_total FROM sales_invoices
          WHERE docstatus = 1)
SELECT p.company, p.from_date, p.to_date, coalesce(sum(h.net_total), 0) AS revenue,
       count(h.name) AS order_count
FROM periods p LEFT JOIN heads h
     ON h.company = p.company AND h.posting_date BETWEEN p.from_date AND p.to_date
GROUP BY 1, 2, 3
