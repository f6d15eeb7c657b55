-- Rule violations of shop settings, invoices and catalogue items.
SELECT 'companies' AS table_name, name AS record, 'shop_name_required' AS rule, 'error' AS severity
FROM companies WHERE setup_completed_at IS NOT NULL
  AND (shop_name IS NULL OR regexp_replace(shop_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')
UNION ALL
SELECT 'companies', name, 'shop_type_domain', 'error' FROM companies
WHERE setup_completed_at IS NOT NULL
  AND (shop_type IS NULL OR shop_type NOT IN ('Grocery', 'Electronics', 'Clothing', 'Hardware',
                                              'Pharmacy', 'Restaurant', 'General'))
UNION ALL
SELECT 'companies', name, 'tax_type_domain', 'error' FROM companies
WHERE setup_completed_at IS NOT NULL
  AND (tax_type IS NULL OR tax_type NOT IN ('VAT', 'TOT', 'None'))
UNION ALL
SELECT 'companies', name, 'vat_without_tin', 'warning' FROM companies
WHERE setup_completed_at IS NOT NULL AND tax_type = 'VAT'
  AND (vat_tin IS NULL OR regexp_replace(vat_tin, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '')
UNION ALL
SELECT DISTINCT 'sales_invoices', name, 'payment_method_domain', 'error' FROM sales_invoices
WHERE payment_method IS NOT NULL AND payment_method <> ''
  AND payment_method NOT IN ('Cash', 'Mobile Money (Telebirr / CBE Birr)', 'Bank Transfer',
                             'Credit')
UNION ALL
SELECT 'item_catalog', name, 'category_domain', 'error' FROM item_catalog
WHERE category IS NOT NULL AND category <> ''
  AND category NOT IN ('Food', 'Electronics', 'Clothing', 'Household', 'Medicine', 'Other')
