-- Attendance company, filled from the employee where blank or null.
SELECT a.name,
       CASE WHEN a.company IS NULL
                 OR regexp_replace(a.company, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''
            THEN e.company ELSE a.company END AS company
FROM attendance a LEFT JOIN employees e ON e.name = a.employee
