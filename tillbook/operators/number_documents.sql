-- Series names of all daily summaries stored into an empty table.
WITH days AS (
    SELECT DISTINCT company, posting_date AS date FROM sales_invoices
    WHERE docstatus = 1 AND company IN (SELECT name FROM companies WHERE NOT is_group))
SELECT 'GDS-' || strftime(date, '%Y-%m-%d') || '-'
           || lpad(CAST(row_number() OVER (PARTITION BY date ORDER BY company) AS VARCHAR), 4, '0')
           AS name,
       company, date
FROM days
