-- Buyers of each first month that buy again in the months after it.
WITH heads AS (
    SELECT DISTINCT name, company, customer, date_trunc('month', posting_date)::DATE AS month, grand_total
    FROM sales_invoices
    WHERE docstatus = 1 AND customer <> 'Walk-in Customer'
      AND posting_date BETWEEN DATE '2023-07-01' AND DATE '2025-07-31'),
buyers AS (SELECT company, customer, min(month) AS cohort FROM heads GROUP BY ALL),
cohorts AS (SELECT company, cohort, count(*) AS cohort_size FROM buyers GROUP BY ALL),
months AS (
    SELECT unnest(generate_series(DATE '2023-07-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month),
bought AS (
    SELECT company, cohort, month, count(DISTINCT customer) AS active, sum(grand_total) AS sales
    FROM heads JOIN buyers USING (company, customer) GROUP BY ALL)
SELECT c.company, c.cohort, date_diff('month', c.cohort, m.month)::INT AS months_since, c.cohort_size,
       coalesce(b.active, 0) AS active_customers, coalesce(b.active, 0) / c.cohort_size AS retention,
       coalesce(b.sales, 0) AS sales
FROM cohorts c JOIN months m ON m.month >= c.cohort
LEFT JOIN bought b ON b.company = c.company AND b.cohort = c.cohort AND b.month = m.month
