-- Positive outstanding balances of submitted purchase invoices per company.
SELECT c.name AS company, coalesce(sum(p.outstanding_amount), 0) AS accounts_payable
FROM companies c
LEFT JOIN purchase_invoices p
       ON p.company = c.name AND p.docstatus = 1 AND p.outstanding_amount > 0
GROUP BY c.name
