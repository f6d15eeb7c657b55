-- Every day from 2023-07-08 to 2025-07-07 closed into an empty store.
WITH heads AS (
    SELECT DISTINCT name, company, posting_date, grand_total, payment_method
    FROM sales_invoices
    WHERE docstatus = 1 AND posting_date BETWEEN DATE '2023-07-08' AND DATE '2025-07-07' AND company IN (SELECT name FROM companies WHERE NOT is_group)
),
totals AS (
    SELECT company, posting_date,
           sum(grand_total) AS total_sales,
           count(*) AS total_invoices,
           coalesce(sum(CASE WHEN payment_method IN ('Mobile Money', 'Bank Transfer', 'Credit')
                             THEN NULL ELSE grand_total END), 0) AS cash_collected,
           coalesce(sum(CASE WHEN payment_method = 'Mobile Money' THEN grand_total END), 0)
               AS mobile_money_collected,
           coalesce(sum(CASE WHEN payment_method = 'Bank Transfer' THEN grand_total END), 0)
               AS bank_collected,
           coalesce(sum(CASE WHEN payment_method = 'Credit' THEN grand_total END), 0)
               AS credit_given
    FROM heads
    GROUP BY company, posting_date
),
item_qty AS (
    SELECT h.company, h.posting_date, l.item_code,
           sum(l.qty) AS quantity, min(l.item_name) AS item_name
    FROM (SELECT DISTINCT name, parent, item_code, item_name, qty FROM sales_invoice_items) l
    JOIN heads h ON l.parent = h.name
    GROUP BY h.company, h.posting_date, l.item_code
),
items AS (
    SELECT company, posting_date,
           CAST(trunc(sum(quantity)) AS BIGINT) AS total_items_sold,
           first(item_name ORDER BY quantity DESC, item_code ASC) AS top_selling_item
    FROM item_qty
    GROUP BY company, posting_date
),
new_customers AS (
    SELECT CAST(timezone('UTC', creation) AS DATE) AS creation_date, count(*) AS new_customers
    FROM customers
    GROUP BY 1
)
SELECT t.posting_date AS date, t.company, t.total_sales, t.total_invoices,
       coalesce(i.total_items_sold, 0) AS total_items_sold,
       i.top_selling_item,
       coalesce(n.new_customers, 0) AS new_customers,
       t.cash_collected, t.mobile_money_collected, t.bank_collected, t.credit_given
FROM totals t
LEFT JOIN items i ON i.company = t.company AND i.posting_date = t.posting_date
LEFT JOIN new_customers n ON n.creation_date = t.posting_date
