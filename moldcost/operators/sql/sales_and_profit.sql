-- Sales, profit and the customer's sales budget on each fact row.
WITH s AS (
    SELECT target_month, factory_code, product_code, sum(amount) AS sales
    FROM sales_actuals WHERE amount IS NOT NULL GROUP BY ALL
),
sb AS (
    SELECT target_month, factory_code, customer_code, sum(amount) AS sb FROM sales_budgets GROUP BY ALL
)
SELECT f.target_month, f.factory_code, f.product_code, f.customer_name, f.total_cost,
       CAST(coalesce(s.sales, 0) AS DECIMAL(18, 2)) AS sales_amount,
       CAST(coalesce(s.sales, 0) - f.total_cost AS DECIMAL(18, 2)) AS profit,
       CAST(sb.sb AS DECIMAL(18, 2)) AS customer_sales_budget
FROM cost_fact f
LEFT JOIN products p ON p.product_code = f.product_code
LEFT JOIN s ON s.target_month = f.target_month AND s.factory_code = f.factory_code AND s.product_code = f.product_code
LEFT JOIN sb ON sb.target_month = f.target_month AND sb.factory_code = f.factory_code
            AND sb.customer_code = p.customer_code
