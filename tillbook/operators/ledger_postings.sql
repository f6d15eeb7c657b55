-- Postings that count, with net amount and account types.
SELECT g.name, g.company, g.account, g.posting_date, g.debit - g.credit AS amount,
       a.root_type, a.account_type
FROM gl_entries g JOIN accounts a ON a.name = g.account
WHERE NOT g.is_cancelled AND NOT a.is_group
