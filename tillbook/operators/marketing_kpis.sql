-- Ten marketing indicators per company-month.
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
mkt AS (
    SELECT company, from_date, to_date, revenue, revenue - cogs AS gross_profit,
           CASE WHEN revenue > 0 THEN (revenue - cogs) / revenue ELSE 0.0 END AS gross_margin,
           0.0 AS marketing_spend, cs AS customers_start, ce AS customers_end,
           greatest(ce - cs, 0) AS new_customers,
           CASE WHEN ce > 0 THEN revenue / ce ELSE revenue END AS arpu,
           0.0 AS expansion_revenue
    FROM m),
k1 AS (
    SELECT *, (CASE WHEN (new_customers) IS NULL OR (new_customers) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((marketing_spend) / (new_customers) AS DOUBLE)) AS DOUBLE) END) AS CAC,
           customers_start + new_customers - customers_end AS lost,
           (CASE WHEN (customers_start) IS NULL OR (customers_start) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((customers_start + new_customers - customers_end) / (customers_start) AS DOUBLE)) AS DOUBLE) END) AS churn,
           customers_start * arpu AS start_rev, arpu * gross_margin AS unit
    FROM mkt),
k2 AS (
    SELECT *, CASE WHEN churn > 0 THEN (CASE WHEN (churn) IS NULL OR (churn) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((unit) / (churn) AS DOUBLE)) AS DOUBLE) END) ELSE 0.0 END AS LTV FROM k1),
k3 AS (SELECT *, (CASE WHEN (CAC) IS NULL OR (CAC) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((LTV) / (CAC) AS DOUBLE)) AS DOUBLE) END) AS LTV_CAC_Ratio FROM k2)
SELECT company, from_date, to_date, CAC,
       (CASE WHEN (revenue) IS NULL OR (revenue) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((marketing_spend) / (revenue) AS DOUBLE)) AS DOUBLE) END) AS Marketing_Spend_Pct,
       (CASE WHEN (marketing_spend) IS NULL OR (marketing_spend) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((revenue) / (marketing_spend) AS DOUBLE)) AS DOUBLE) END) AS Marketing_Efficiency,
       1 - churn AS Retention_Rate, churn AS Churn_Rate,
       (CASE WHEN (start_rev) IS NULL OR (start_rev) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((start_rev + expansion_revenue - lost * arpu) / (start_rev) AS DOUBLE)) AS DOUBLE) END) AS Net_Revenue_Retention,
       LTV, LTV_CAC_Ratio,
       CASE WHEN unit > 0 THEN (CASE WHEN (unit) IS NULL OR (unit) = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST((CAC) / (unit) AS DOUBLE)) AS DOUBLE) END) ELSE 0.0 END AS Payback_Period_Months,
       CASE WHEN LTV_CAC_Ratio >= 3 THEN 'Healthy' ELSE 'Needs Optimization' END AS Status
FROM k3
