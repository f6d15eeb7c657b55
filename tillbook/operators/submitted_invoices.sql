-- Every submitted sales invoice once.
SELECT DISTINCT name, company, customer, posting_date, net_total, grand_total,
       outstanding_amount, payment_method
FROM sales_invoices
WHERE docstatus = 1
