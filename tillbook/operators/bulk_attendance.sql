-- Present for every active employee not yet marked on 2025-06-30 (drafts block).
SELECT e.name AS employee, e.employee_name, e.company, DATE '2025-06-30' AS attendance_date,
       'Present' AS status, 1 AS docstatus
FROM employees e
WHERE e.status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM attendance a WHERE a.employee = e.name
                  AND a.attendance_date = DATE '2025-06-30' AND a.docstatus <> 2)
