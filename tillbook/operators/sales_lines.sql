-- Lines of submitted invoices with the invoice's company and posting date.
WITH heads AS (SELECT DISTINCT name, company, posting_date FROM sales_invoices WHERE docstatus = 1),
     items AS (SELECT DISTINCT name, parent, item_code, item_name, qty, valuation_rate, amount
               FROM sales_invoice_items)
SELECT l.name, l.parent, h.company, h.posting_date, l.item_code, l.item_name, l.qty,
       l.valuation_rate, l.amount
FROM items l JOIN heads h ON l.parent = h.name
