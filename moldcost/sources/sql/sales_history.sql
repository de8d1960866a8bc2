-- Sales actuals with an amount and sales budgets in one table.
SELECT 'actual' AS kind, target_month, factory_code, product_code, CAST(NULL AS VARCHAR) AS customer_code, amount
FROM sales_actuals WHERE amount IS NOT NULL
UNION ALL
SELECT 'budget' AS kind, target_month, factory_code, CAST(NULL AS VARCHAR) AS product_code, customer_code, amount
FROM sales_budgets
