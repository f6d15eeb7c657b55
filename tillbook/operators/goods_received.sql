-- Line count and received quantity per purchase invoice.
SELECT name, coalesce(len(items), 0) AS line_count,
       coalesce((SELECT sum(coalesce(u.x.qty, 0)) FROM (SELECT unnest(items) AS x) u), 0)
           AS total_qty
FROM purchase_invoices
