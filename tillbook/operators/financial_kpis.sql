-- Seventeen financial ratios per company-month, rounded as Python's round(x, 2).
WITH periods AS (
    SELECT c.name AS company, CAST(m.generate_series AS DATE) AS from_date,
           CAST(last_day(m.generate_series) AS DATE) AS to_date
    FROM companies c,
         generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) m),
heads AS (SELECT DISTINCT name, company, customer, posting_date, net_total, outstanding_amount
          FROM sales_invoices WHERE docstatus = 1),
rev AS (SELECT p.company, p.from_date, p.to_date, coalesce(sum(h.net_total), 0) AS revenue,
               count(h.name) AS orders
        FROM periods p LEFT JOIN heads h
             ON h.company = p.company AND h.posting_date BETWEEN p.from_date AND p.to_date
        GROUP BY 1, 2, 3),
lines AS (SELECT DISTINCT l.name, h.company, h.posting_date, l.qty, l.valuation_rate
          FROM sales_invoice_items l JOIN heads h ON l.parent = h.name),
cogs AS (SELECT p.company, p.from_date, p.to_date,
                coalesce(sum(l.valuation_rate * l.qty), 0) AS cogs,
                CAST(trunc(coalesce(sum(l.qty), 0)) AS BIGINT) AS units
         FROM periods p LEFT JOIN lines l
              ON l.company = p.company AND l.posting_date BETWEEN p.from_date AND p.to_date
         GROUP BY 1, 2, 3),
postings AS (SELECT g.company, g.posting_date, g.debit - g.credit AS amount, a.root_type,
                    a.account_type
             FROM gl_entries g JOIN accounts a ON a.name = g.account
             WHERE NOT g.is_cancelled AND NOT a.is_group),
opex AS (SELECT p.company, p.from_date, p.to_date, coalesce(sum(g.amount), 0) AS opex
         FROM periods p LEFT JOIN postings g
              ON g.company = p.company AND g.posting_date BETWEEN p.from_date AND p.to_date
             AND g.root_type = 'Expense'
             AND g.account_type NOT IN ('Cost of Goods Sold', 'Stock Adjustment')
         GROUP BY 1, 2, 3),
buyers AS (SELECT p.company, p.from_date, p.to_date,
                  count(DISTINCT CASE WHEN h.posting_date < p.from_date THEN h.customer END) AS cs,
                  count(DISTINCT h.customer) AS ce
           FROM periods p LEFT JOIN heads h
                ON h.company = p.company AND h.posting_date <= p.to_date
               AND h.customer IS NOT NULL AND h.customer <> 'Walk-in Customer'
           GROUP BY 1, 2, 3),
cash AS (SELECT c.name AS company,
                coalesce(sum(CASE WHEN g.account_type IN ('Cash', 'Bank') THEN g.amount END), 0)
                    AS cash
         FROM companies c LEFT JOIN postings g ON g.company = c.name GROUP BY 1),
ar AS (SELECT c.name AS company,
              coalesce(sum(CASE WHEN h.outstanding_amount > 0 THEN h.outstanding_amount END), 0)
                  AS ar
       FROM companies c LEFT JOIN heads h ON h.company = c.name GROUP BY 1),
ap AS (SELECT c.name AS company, coalesce(sum(p.outstanding_amount), 0) AS ap
       FROM companies c LEFT JOIN purchase_invoices p
            ON p.company = c.name AND p.docstatus = 1 AND p.outstanding_amount > 0
       GROUP BY 1),
staff AS (SELECT c.name AS company, count(e.name) AS staff
          FROM companies c LEFT JOIN employees e ON e.company = c.name AND e.status = 'Active'
          GROUP BY 1),
stock AS (SELECT coalesce(sum(b.actual_qty * i.valuation_rate), 0) AS stock
          FROM bins b JOIN item_catalog i ON i.name = b.item_code
          WHERE i.is_stock_item AND NOT i.disabled),
m AS (SELECT rev.company, rev.from_date, rev.to_date,
             CAST(rev.revenue AS DOUBLE) AS revenue, rev.orders,
             CAST(cogs.cogs AS DOUBLE) AS cogs, cogs.units, CAST(opex.opex AS DOUBLE) AS opex,
             buyers.cs, buyers.ce, CAST(cash.cash AS DOUBLE) AS cash, CAST(ar.ar AS DOUBLE) AS ar,
             CAST(ap.ap AS DOUBLE) AS ap, staff.staff, CAST(stock.stock AS DOUBLE) AS stock
      FROM rev
      JOIN cogs USING (company, from_date, to_date)
      JOIN opex USING (company, from_date, to_date)
      JOIN buyers USING (company, from_date, to_date)
      JOIN cash USING (company) JOIN ar USING (company) JOIN ap USING (company)
      JOIN staff USING (company) CROSS JOIN stock),
fin AS (
    SELECT company, from_date, to_date, revenue AS Revenue, cogs AS COGS,
           revenue - cogs AS Gross_Profit, opex AS operating_expenses,
           revenue - cogs - opex AS EBIT, revenue - cogs - opex AS EBITDA,
           0.0 AS Interest_Expense, revenue - cogs - opex AS Net_Income,
           cash AS cash_equivalents, ar AS accounts_receivable, stock AS inventory,
           ap AS accounts_payable, 0.0 AS accrued_expenses, 0.0 AS fixed_assets_ppe,
           0.0 AS intangible_assets, cash + stock - ap AS shareholders_equity,
           0.0 AS long_term_debt, 0.0 AS stock_price, 0.0 AS shares_outstanding
    FROM m),
base AS (
    SELECT *, cash_equivalents + accounts_receivable + inventory AS ca,
           cash_equivalents + accounts_receivable + inventory + fixed_assets_ppe
               + intangible_assets AS ta,
           accounts_payable + accrued_expenses AS cl,
           (CASE WHEN (shares_outstanding) IS NULL OR (shares_outstanding) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Net_Income) / (shares_outstanding) AS DOUBLE)) AS DOUBLE) END) AS eps
    FROM fin)
SELECT company, from_date, to_date,
       (CASE WHEN (cl) IS NULL OR (cl) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((ca) / (cl) AS DOUBLE)) AS DOUBLE) END) AS Current_Ratio,
       (CASE WHEN (cl) IS NULL OR (cl) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((ca - inventory) / (cl) AS DOUBLE)) AS DOUBLE) END) AS Quick_Ratio,
       (CASE WHEN (cl) IS NULL OR (cl) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((cash_equivalents) / (cl) AS DOUBLE)) AS DOUBLE) END) AS Cash_Ratio,
       (CASE WHEN (ta) IS NULL OR (ta) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((ta - shareholders_equity) / (ta) AS DOUBLE)) AS DOUBLE) END) AS Debt_Ratio,
       (CASE WHEN (shareholders_equity) IS NULL OR (shareholders_equity) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((ta) / (shareholders_equity) AS DOUBLE)) AS DOUBLE) END) AS Equity_Multiplier,
       (CASE WHEN (Interest_Expense) IS NULL OR (Interest_Expense) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((EBIT) / (Interest_Expense) AS DOUBLE)) AS DOUBLE) END) AS TIE,
       (CASE WHEN (Interest_Expense) IS NULL OR (Interest_Expense) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((EBITDA) / (Interest_Expense) AS DOUBLE)) AS DOUBLE) END) AS Cash_Coverage,
       (CASE WHEN (Revenue) IS NULL OR (Revenue) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Gross_Profit) / (Revenue) AS DOUBLE)) AS DOUBLE) END) AS Gross_Margin,
       (CASE WHEN (Revenue) IS NULL OR (Revenue) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Net_Income) / (Revenue) AS DOUBLE)) AS DOUBLE) END) AS Net_Profit_Margin,
       (CASE WHEN (ta) IS NULL OR (ta) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Net_Income) / (ta) AS DOUBLE)) AS DOUBLE) END) AS ROA,
       (CASE WHEN (shareholders_equity) IS NULL OR (shareholders_equity) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Net_Income) / (shareholders_equity) AS DOUBLE)) AS DOUBLE) END) AS ROE,
       (CASE WHEN (Revenue) IS NULL OR (Revenue) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Net_Income) / (Revenue) AS DOUBLE)) AS DOUBLE) END) AS Profit_Margin,
       (CASE WHEN (ta) IS NULL OR (ta) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((Revenue) / (ta) AS DOUBLE)) AS DOUBLE) END) AS Asset_Turnover,
       (CASE WHEN (shareholders_equity) IS NULL OR (shareholders_equity) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((ta) / (shareholders_equity) AS DOUBLE)) AS DOUBLE) END) AS Leverage,
       (CASE WHEN (eps) IS NULL OR (eps) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((stock_price) / (eps) AS DOUBLE)) AS DOUBLE) END) AS PE_Ratio,
       (CASE WHEN (shareholders_equity) IS NULL OR (shareholders_equity) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((stock_price * shares_outstanding) / (shareholders_equity) AS DOUBLE)) AS DOUBLE) END) AS Market_to_Book,
       (CASE WHEN (EBITDA) IS NULL OR (EBITDA) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((stock_price * shares_outstanding + long_term_debt - cash_equivalents) / (EBITDA) AS DOUBLE)) AS DOUBLE) END)
           AS EV_EBITDA
FROM base
