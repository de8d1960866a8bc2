-- Factories whose 2026-09 variance rate exceeds 0.05, with their three worst products.
WITH m AS (SELECT * FROM variance_mart WHERE target_month = DATE '2026-09-01'),
r AS (
    SELECT factory_code,
           CASE WHEN sum(budget_cost) <> 0
                THEN CAST(sum(cost_budget_variance_amount) AS DOUBLE) / CAST(sum(budget_cost) AS DOUBLE) END
               AS factory_rate
    FROM m GROUP BY factory_code
)
SELECT m.factory_code, m.factory_name, r.factory_rate, m.cost_budget_variance_rank AS rank, m.product_code,
       m.cost_budget_variance_amount AS variance_amount
FROM m JOIN r USING (factory_code)
WHERE r.factory_rate > 0.05 AND m.cost_budget_variance_rank <= 3
