-- The account sales tax posts to, per company.
WITH cand AS (
    SELECT c.name AS company, k.rank, k.base || ' - ' || c.abbr AS account
    FROM companies c,
         (VALUES (0, 'Output Tax'), (1, 'VAT'), (2, 'Tax Payable'), (3, 'Sales Tax'),
                 (4, 'Creditors')) k(rank, base)),
named AS (SELECT company, arg_min(account, rank) AS named FROM cand
          WHERE account IN (SELECT name FROM accounts) GROUP BY company),
typed AS (SELECT company, min(name) AS typed FROM accounts
          WHERE NOT is_group AND account_type = 'Tax' GROUP BY company),
tax_account AS (
    SELECT c.name AS company, coalesce(n.named, t.typed) AS account
    FROM companies c LEFT JOIN named n ON n.company = c.name LEFT JOIN typed t ON t.company = c.name)
SELECT * FROM tax_account
