-- Per customer and fiscal year: sales, cost, profit, margin and attainment of the sales budget.
WITH cost AS (
    SELECT p.customer_code, year(CAST(f.target_month - INTERVAL 3 MONTH AS DATE)) AS fiscal_year,
           sum(f.total_cost) AS total_cost
    FROM cost_fact f LEFT JOIN products p USING (product_code) GROUP BY ALL
),
sales AS (
    SELECT p.customer_code, year(CAST(s.target_month - INTERVAL 3 MONTH AS DATE)) AS fiscal_year,
           sum(s.amount) AS sales
    FROM sales_actuals s JOIN products p USING (product_code) WHERE s.amount IS NOT NULL GROUP BY ALL
),
budget AS (
    SELECT customer_code, year(CAST(target_month - INTERVAL 3 MONTH AS DATE)) AS fiscal_year,
           sum(amount) AS sales_budget
    FROM sales_budgets GROUP BY ALL
),
keys AS (
    SELECT customer_code, fiscal_year FROM cost UNION SELECT customer_code, fiscal_year FROM sales
    UNION SELECT customer_code, fiscal_year FROM budget
),
j AS (
    SELECT k.customer_code, c.customer_name, CAST(k.fiscal_year AS INTEGER) AS fiscal_year,
           coalesce(sales.sales, 0) AS s, coalesce(cost.total_cost, 0) AS t, coalesce(budget.sales_budget, 0) AS b
    FROM keys k
    LEFT JOIN cost ON cost.customer_code IS NOT DISTINCT FROM k.customer_code AND cost.fiscal_year = k.fiscal_year
    LEFT JOIN sales ON sales.customer_code IS NOT DISTINCT FROM k.customer_code AND sales.fiscal_year = k.fiscal_year
    LEFT JOIN budget ON budget.customer_code IS NOT DISTINCT FROM k.customer_code AND budget.fiscal_year = k.fiscal_year
    LEFT JOIN customers c ON c.customer_code = k.customer_code
)
SELECT customer_code, customer_name, fiscal_year, CAST(s AS DECIMAL(18, 2)) AS sales,
       CAST(t AS DECIMAL(18, 2)) AS total_cost, CAST(s - t AS DECIMAL(18, 2)) AS profit,
       CASE WHEN s <> 0 THEN CAST(s - t AS DOUBLE) / CAST(s AS DOUBLE) END AS margin,
       CAST(b AS DECIMAL(18, 2)) AS sales_budget,
       CASE WHEN b <> 0 THEN CAST(s AS DOUBLE) / CAST(b AS DOUBLE) END AS budget_attainment
FROM j
