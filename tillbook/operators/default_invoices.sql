-- Draft invoices with blank customer and tax template filled from shop defaults.
WITH cand AS (
    SELECT c.name AS company, k.rank, k.base || ' - ' || c.abbr AS account
    FROM companies c,
         (VALUES (0, 'Output Tax'), (1, 'VAT'), (2, 'Tax Payable'), (3, 'Sales Tax'),
                 (4, 'Creditors')) k(rank, base)),
named AS (SELECT company, arg_min(account, rank) AS named FROM cand
          WHERE account IN (SELECT name FROM accounts) GROUP BY company),
typed AS (SELECT company, min(name) AS typed FROM accounts
          WHERE NOT is_group AND account_type = 'Tax' GROUP BY company),
tax_account AS (
    SELECT c.name AS company, coalesce(n.named, t.typed) AS account
    FROM companies c LEFT JOIN named n ON n.company = c.name LEFT JOIN typed t ON t.company = c.name),
templates AS (
    SELECT CASE WHEN c.tax_type = 'VAT' THEN 'Ethiopian VAT 15% - ' ELSE 'Ethiopian TOT 2% - ' END
               || c.abbr AS title,
           c.name AS company, 'On Net Total' AS charge_type, t.account AS account_head,
           CAST(CASE WHEN c.tax_type = 'VAT' THEN 15 ELSE 2 END AS DECIMAL(5,2)) AS rate,
           CASE WHEN c.tax_type = 'VAT' THEN 'VAT @ 15%' ELSE 'TOT (Turnover Tax) @ 2%' END
               AS description
    FROM companies c JOIN tax_account t ON t.company = c.name
    WHERE c.setup_completed_at IS NOT NULL AND c.tax_type IS NOT NULL AND c.tax_type <> ''
      AND c.tax_type <> 'None' AND t.account IS NOT NULL),
drafts AS (SELECT DISTINCT name, company, customer, taxes_and_charges FROM sales_invoices
           WHERE docstatus = 0)
SELECT d.name,
       CASE WHEN d.customer IS NULL OR d.customer = '' THEN 'Walk-in Customer'
            ELSE d.customer END AS customer,
       CASE WHEN d.taxes_and_charges IS NULL OR d.taxes_and_charges = ''
            THEN (SELECT t.title FROM templates t JOIN companies c ON c.name = t.company
                  WHERE t.company = d.company AND c.tax_type IS NOT NULL AND c.tax_type <> ''
                    AND c.tax_type <> 'None' AND contains(t.title, c.tax_type))
            ELSE d.taxes_and_charges END AS taxes_and_charges
FROM drafts d
