-- Invoice totals recomputed from lines, tax rounded per line.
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
rates AS (
    SELECT c.name AS company,
           CASE WHEN t.title IS NULL THEN 0 WHEN c.tax_type = 'VAT' THEN 15
                WHEN c.tax_type IS NULL OR c.tax_type = '' OR c.tax_type = 'None' THEN 0
                ELSE 2 END AS rate
    FROM companies c LEFT JOIN templates t ON t.company = c.name),
heads AS (SELECT DISTINCT i.name, coalesce(r.rate, 0) AS rate
          FROM sales_invoices i LEFT JOIN rates r ON r.company = i.company),
items AS (SELECT DISTINCT name, parent, amount FROM sales_invoice_items)
SELECT h.name, count(*) AS line_count, sum(l.amount) AS net_total,
       sum(round(l.amount * h.rate * 0.01, 2)) AS tax_amount,
       sum(l.amount) + sum(round(l.amount * h.rate * 0.01, 2)) AS grand_total
FROM items l JOIN heads h ON h.name = l.parent
GROUP BY h.name
