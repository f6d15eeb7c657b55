-- Active employees per company.
SELECT c.name AS company, count(e.name) AS employees
FROM companies c LEFT JOIN employees e ON e.company = c.name AND e.status = 'Active'
GROUP BY c.name
