-- Runs of three or more consecutive over-budget months per factory and product.
WITH o AS (
    SELECT factory_code, product_code, target_month, cost_budget_variance_amount,
           year(target_month) * 12 + month(target_month)
             - row_number() OVER (PARTITION BY factory_code, product_code ORDER BY target_month) AS grp
    FROM variance_mart WHERE cost_budget_status = 'OVER_BUDGET'
)
SELECT factory_code, product_code, min(target_month) AS start_month, max(target_month) AS end_month,
       CAST(count(*) AS INTEGER) AS months, CAST(sum(cost_budget_variance_amount) AS DECIMAL(18, 2)) AS total_overrun
FROM o
GROUP BY factory_code, product_code, grp
HAVING count(*) >= 3
