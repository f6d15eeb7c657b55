-- Sales including tax and invoice count per company and posting day.
SELECT company, posting_date, sum(grand_total) AS total_sales, count(*) AS invoice_count
FROM (SELECT DISTINCT name, company, posting_date, grand_total FROM sales_invoices
      WHERE docstatus = 1)
GROUP BY company, posting_date
