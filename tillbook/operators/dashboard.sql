-- The dashboard of every company on 2025-07-07.
WITH heads AS (SELECT DISTINCT name, company, posting_date, grand_total, outstanding_amount
          FROM sales_invoices WHERE docstatus = 1),
inv AS (SELECT company,
               coalesce(sum(CASE WHEN posting_date = DATE '2025-07-07' THEN grand_total END), 0)
                   AS todays_sales,
               coalesce(sum(CASE WHEN posting_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
                                 THEN grand_total END), 0) AS monthly_sales,
               count(CASE WHEN posting_date = DATE '2025-07-07' THEN 1 END) AS invoices_today,
               coalesce(sum(CASE WHEN outstanding_amount > 0 THEN outstanding_amount END), 0)
                   AS outstanding_credit
        FROM heads GROUP BY company),
per_item AS (SELECT h.company, l.item_code, min(l.item_name) AS item_name, sum(l.qty) AS qty
             FROM (SELECT DISTINCT name, parent, item_code, item_name, qty
                   FROM sales_invoice_items) l
             JOIN heads h ON h.name = l.parent AND h.posting_date = DATE '2025-07-07'
             GROUP BY 1, 2),
top AS (SELECT company, first(item_name ORDER BY qty DESC, item_code) AS top_item
        FROM per_item GROUP BY company),
low AS (SELECT count(DISTINCT b.item_code) AS low_stock_count
        FROM bins b JOIN item_catalog i ON i.name = b.item_code
        WHERE NOT i.disabled AND i.is_stock_item AND i.reorder_point > 0
          AND b.actual_qty <= i.reorder_point),
dash AS (
    SELECT c.name AS company, coalesce(inv.todays_sales, 0) AS todays_sales,
           coalesce(inv.monthly_sales, 0) AS monthly_sales,
           coalesce(inv.invoices_today, 0) AS invoices_today, low.low_stock_count,
           coalesce(inv.outstanding_credit, 0) AS outstanding_credit,
           (SELECT count(*) FROM employees e WHERE e.company = c.name AND e.status = 'Active')
               AS employee_count,
           top.top_item
    FROM companies c LEFT JOIN inv ON inv.company = c.name LEFT JOIN top ON top.company = c.name
    CROSS JOIN low)
SELECT * FROM dash
