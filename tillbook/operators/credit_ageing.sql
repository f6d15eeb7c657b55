-- Unpaid balances per shop and customer, by days since posting.
WITH unpaid AS (
    SELECT DISTINCT name, company, customer, posting_date, outstanding_amount AS due,
           DATE '2025-07-07' - posting_date AS age
    FROM sales_invoices WHERE docstatus = 1 AND outstanding_amount > 0)
SELECT u.company, u.customer, any_value(c.customer_name) AS customer_name, any_value(c.mobile_no) AS phone,
       coalesce(sum(due) FILTER (age <= 30), 0) AS due_0_30,
       coalesce(sum(due) FILTER (age BETWEEN 31 AND 60), 0) AS due_31_60,
       coalesce(sum(due) FILTER (age BETWEEN 61 AND 90), 0) AS due_61_90,
       coalesce(sum(due) FILTER (age > 90), 0) AS due_over_90,
       sum(due) AS total_due, count(*) AS unpaid_invoices, min(posting_date) AS oldest_invoice
FROM unpaid u LEFT JOIN customers c ON c.name = u.customer
GROUP BY u.company, u.customer
