-- Days per employee, month and status; the latest submitted mark of a day counts.
WITH marks AS (
    SELECT * FROM attendance WHERE docstatus = 1
    QUALIFY row_number() OVER (PARTITION BY employee, attendance_date ORDER BY creation DESC, name DESC) = 1)
SELECT m.employee, CAST(date_trunc('month', m.attendance_date) AS DATE) AS month, e.employee_name, e.company,
       count(*) FILTER (m.status = 'Present') AS present, count(*) FILTER (m.status = 'Absent') AS absent,
       count(*) FILTER (m.status = 'Half Day') AS half_day, count(*) FILTER (m.status = 'On Leave') AS on_leave,
       count(*) FILTER (m.status = 'Work From Home') AS work_from_home,
       count(*) FILTER (m.late_entry) AS late, count(*) AS marked
FROM marks m LEFT JOIN employees e ON e.name = m.employee
GROUP BY ALL
