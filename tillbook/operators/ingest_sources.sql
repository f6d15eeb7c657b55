-- Row counts of the typed tables, replayed invoice and line rows counted once.
SELECT 'companies' AS table_name, count(*) AS row_count, count(DISTINCT name) AS distinct_first_column FROM companies
UNION ALL SELECT 'warehouses', count(*), count(DISTINCT name) FROM warehouses
UNION ALL SELECT 'accounts', count(*), count(DISTINCT name) FROM accounts
UNION ALL SELECT 'customers', count(*), count(DISTINCT name) FROM customers
UNION ALL SELECT 'item_catalog', count(*), count(DISTINCT name) FROM item_catalog
UNION ALL SELECT 'bins', count(*), count(DISTINCT item_code) FROM bins
UNION ALL SELECT 'sales_invoices', count(DISTINCT name), count(DISTINCT name) FROM sales_invoices
UNION ALL SELECT 'sales_invoice_items', count(DISTINCT name), count(DISTINCT name) FROM sales_invoice_items
UNION ALL SELECT 'gl_entries', count(*), count(DISTINCT name) FROM gl_entries
UNION ALL SELECT 'purchase_invoices', count(*), count(DISTINCT name) FROM purchase_invoices
UNION ALL SELECT 'employees', count(*), count(DISTINCT name) FROM employees
UNION ALL SELECT 'attendance', count(*), count(DISTINCT name) FROM attendance
