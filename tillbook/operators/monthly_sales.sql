-- Sales including tax per company and calendar month.
SELECT company, CAST(date_trunc('month', posting_date) AS DATE) AS month,
       sum(grand_total) AS monthly_sales, count(*) AS invoice_count
FROM (SELECT DISTINCT name, company, posting_date, grand_total FROM sales_invoices
      WHERE docstatus = 1)
GROUP BY 1, 2
