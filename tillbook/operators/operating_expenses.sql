-- Operating expenses per company-month.
WITH periods AS (
    SELECT c.name AS company, CAST(m.generate_series AS DATE) AS from_date,
           CAST(last_day(m.generate_series) AS DATE) AS to_date
    FROM companies c,
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) m),
postings AS (
    SELECT g.company, g.posting_date, g.debit - g.credit AS amount
    FROM gl_entries g JOIN accounts a ON a.name = g.account
    WHERE NOT g.is_cancelled AND NOT a.is_group AND a.root_type = 'Expense'
      AND a.account_type NOT IN ('Cost of Goods Sold', 'Stock Adjustment'))
SELECT p.company, p.from_date, p.to_date, coalesce(sum(g.amount), 0) AS operating_expenses
FROM periods p LEFT JOIN postings g
     ON g.company = p.company AND g.posting_date BETWEEN p.from_date AND p.to_date
GROUP BY 1, 2, 3
