-- Typed attendance requests with defaults filled in and the first rule that refuses each.
WITH filled AS (
    SELECT r.name AS request, r.employee, r.creation, e.employee_name, e.name IS NOT NULL AS known,
           coalesce(r.attendance_date, CAST(timezone('UTC', r.creation) AS DATE)) AS attendance_date,
           CASE WHEN r.status IS NULL OR regexp_full_match(r.status, '[\s\p{Z}]*') THEN 'Present' ELSE r.status END AS status,
           CASE WHEN r.company IS NULL OR regexp_full_match(r.company, '[\s\p{Z}]*') THEN e.company ELSE r.company END AS company
    FROM attendance_requests r LEFT JOIN employees e ON e.name = r.employee),
judged AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown employee'
                   WHEN status NOT IN ('Present', 'Absent', 'Half Day', 'On Leave', 'Work From Home') THEN 'invalid status'
                   WHEN EXISTS (SELECT 1 FROM attendance a WHERE a.employee = filled.employee AND a.docstatus <> 2
                                AND a.attendance_date = filled.attendance_date) THEN 'already marked' END AS refusal
    FROM filled)
SELECT request, employee, employee_name, attendance_date, status, company,
       coalesce(refusal, CASE WHEN row_number() OVER (PARTITION BY employee, attendance_date, refusal IS NULL
                                                      ORDER BY creation, request) > 1 THEN 'repeated' END, 'accepted') AS outcome
FROM judged
