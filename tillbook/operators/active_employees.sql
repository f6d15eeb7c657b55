-- Employees whose status is exactly Active.
SELECT name, employee_name, company FROM employees WHERE status = 'Active'
