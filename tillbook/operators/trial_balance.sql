-- Opening, movements and closing per account from July 2024 to July 2025; groups sum all accounts below them.
WITH RECURSIVE above AS (
    SELECT a.name AS account, p.name AS ancestor
    FROM accounts a JOIN accounts p ON p.name = a.parent_account
    UNION
    SELECT u.account, p.name
    FROM above u JOIN accounts a ON a.name = u.ancestor JOIN accounts p ON p.name = a.parent_account),
own AS (
    SELECT a.name AS account,
           coalesce(sum(CASE WHEN g.posting_date < DATE '2024-07-08' THEN g.debit - g.credit END), 0) AS opening,
           coalesce(sum(CASE WHEN g.posting_date >= DATE '2024-07-08' THEN g.debit END), 0) AS debit,
           coalesce(sum(CASE WHEN g.posting_date >= DATE '2024-07-08' THEN g.credit END), 0) AS credit
    FROM accounts a
    LEFT JOIN gl_entries g ON g.account = a.name AND NOT g.is_cancelled AND g.posting_date <= DATE '2025-07-07'
    WHERE NOT a.is_group
    GROUP BY a.name),
figures AS (
    SELECT * FROM own
    UNION ALL
    SELECT u.ancestor, sum(o.opening), sum(o.debit), sum(o.credit)
    FROM above u JOIN own o ON o.account = u.account JOIN accounts g ON g.name = u.ancestor AND g.is_group
    GROUP BY u.ancestor)
SELECT a.name AS account, a.company, a.root_type, a.is_group,
       coalesce(f.opening, 0) AS opening, coalesce(f.debit, 0) AS debit, coalesce(f.credit, 0) AS credit,
       coalesce(f.opening + f.debit - f.credit, 0) AS closing
FROM accounts a LEFT JOIN figures f ON f.account = a.name
