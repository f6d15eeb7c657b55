-- Cash and bank balance per company from the whole ledger.
SELECT c.name AS company, coalesce(sum(g.debit - g.credit), 0) AS cash_equivalents
FROM companies c
LEFT JOIN (SELECT g.* FROM gl_entries g JOIN accounts a ON a.name = g.account
           WHERE NOT g.is_cancelled AND NOT a.is_group AND a.account_type IN ('Cash', 'Bank')) g
       ON g.company = c.name
GROUP BY c.name
