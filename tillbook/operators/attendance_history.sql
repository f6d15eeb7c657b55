-- All attendance records of active employees.
SELECT a.name, a.employee, a.attendance_date, a.status, a.docstatus, a.company
FROM attendance a
WHERE a.employee IN (SELECT name FROM employees WHERE status = 'Active')
