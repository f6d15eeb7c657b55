-- Each customer's 50 most recent submitted invoices.
SELECT customer, CAST(rank AS INTEGER) AS rank, name, posting_date, grand_total,
       outstanding_amount, payment_method, status
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer
                                 ORDER BY posting_date DESC, creation DESC, name ASC) AS rank
    FROM (SELECT DISTINCT name, customer, posting_date, creation, grand_total,
                          outstanding_amount, payment_method, status
          FROM sales_invoices WHERE docstatus = 1 AND customer IS NOT NULL))
WHERE rank <= 50
