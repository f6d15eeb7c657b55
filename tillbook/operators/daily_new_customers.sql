-- Customers created per UTC calendar day, all shops together.
SELECT CAST(timezone('UTC', creation) AS DATE) AS creation_date, count(*) AS new_customers
FROM customers
GROUP BY 1
