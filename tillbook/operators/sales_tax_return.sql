-- Sales with and without tax per shop and month, against the tax due by the shop's tax type.
WITH heads AS (
    SELECT DISTINCT name, company, date_trunc('month', posting_date)::DATE AS month, net_total,
           coalesce(list_sum(list_transform(taxes, lambda t: coalesce(t.tax_amount, 0))), 0) AS tax
    FROM sales_invoices WHERE docstatus = 1),
months AS (
    SELECT company, month, coalesce(sum(net_total) FILTER (tax <> 0), 0) AS taxed_sales,
           coalesce(sum(net_total) FILTER (tax = 0), 0) AS untaxed_sales, sum(tax) AS tax_charged, sum(net_total) AS net
    FROM heads GROUP BY ALL),
due AS (
    SELECT m.*, c.tax_type, nullif(regexp_replace(c.vat_tin, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS tin,
           m.net * CASE WHEN c.tax_type = 'VAT' THEN 0.15
                        WHEN coalesce(c.tax_type, '') IN ('', 'None') THEN 0.00 ELSE 0.02 END AS expected_tax
    FROM months m LEFT JOIN companies c ON c.name = m.company)
SELECT company, month, tax_type, tin, taxed_sales, untaxed_sales, tax_charged, expected_tax,
       tax_charged - expected_tax AS difference
FROM due
