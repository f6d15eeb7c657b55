-- Positive outstanding balances of submitted invoices per company.
SELECT c.name AS company, coalesce(sum(i.outstanding_amount), 0) AS accounts_receivable
FROM companies c
LEFT JOIN (SELECT DISTINCT name, company, outstanding_amount FROM sales_invoices
           WHERE docstatus = 1 AND outstanding_amount > 0) i ON i.company = c.name
GROUP BY c.name
