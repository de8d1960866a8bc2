-- The budget-variance mart with the additive lot measures kept.
WITH m AS (
    SELECT f.*,
           CAST(f.total_cost - f.budget_cost AS DECIMAL(18, 2)) AS cost_budget_variance_amount,
           CAST(coalesce(py.total_cost, 0) AS DECIMAL(18, 2)) AS prior_year_total_cost
    FROM cost_fact_measures f
    LEFT JOIN cost_fact_measures py
      ON py.factory_code = f.factory_code AND py.product_code = f.product_code
     AND CAST(py.target_month + INTERVAL 12 MONTH AS DATE) = f.target_month
)
SELECT target_month, factory_code, factory_name, product_code, product_name, customer_name,
       direct_material_cost, indirect_cost, total_cost, budget_cost, production_qty_kg,
       cost_budget_variance_amount,
       CASE WHEN budget_cost <> 0
            THEN CAST(cost_budget_variance_amount AS DOUBLE) / CAST(budget_cost AS DOUBLE) END
           AS cost_budget_variance_rate,
       CASE WHEN budget_cost = 0 THEN 'NO_BUDGET'
            WHEN cost_budget_variance_amount > 0 THEN 'OVER_BUDGET' ELSE 'WITHIN_BUDGET' END AS cost_budget_status,
       prior_year_total_cost,
       CAST(total_cost - prior_year_total_cost AS DECIMAL(18, 2)) AS cost_yoy_amount,
       CASE WHEN prior_year_total_cost <> 0
            THEN CAST(total_cost - prior_year_total_cost AS DOUBLE) / abs(CAST(prior_year_total_cost AS DOUBLE)) END
           AS cost_yoy_rate,
       CAST(rank() OVER (PARTITION BY target_month, factory_code ORDER BY cost_budget_variance_amount DESC) AS BIGINT)
           AS cost_budget_variance_rank,
       CASE WHEN production_qty_kg <> 0 THEN CAST(defect_kg AS DOUBLE) / CAST(production_qty_kg AS DOUBLE) END
           AS defect_rate,
       CASE WHEN hours_with_std <> 0 THEN CAST(std_hours AS DOUBLE) / CAST(hours_with_std AS DOUBLE) END
           AS productivity_vs_standard_rate,
       CASE WHEN production_qty_kg <> 0 THEN CAST(total_cost AS DOUBLE) / CAST(production_qty_kg AS DOUBLE) END
           AS cost_per_production_kg,
       hours, defect_kg, std_hours, hours_with_std
FROM m
