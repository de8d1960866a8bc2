-- The seven catalog metrics per month and factory.
SELECT target_month, factory_code,
       CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
       CAST(sum(direct_material_cost) AS DECIMAL(18, 2)) AS direct_material_cost,
       CAST(sum(indirect_cost) AS DECIMAL(18, 2)) AS indirect_cost,
       CAST(sum(budget_cost) AS DECIMAL(18, 2)) AS budget_cost,
       CAST(sum(total_cost) - sum(budget_cost) AS DECIMAL(18, 2)) AS cost_budget_variance,
       CASE WHEN sum(budget_cost) <> 0
            THEN CAST(sum(total_cost) - sum(budget_cost) AS DOUBLE) / CAST(sum(budget_cost) AS DOUBLE) END
           AS cost_budget_variance_rate,
       CASE WHEN sum(production_qty_kg) <> 0
            THEN CAST(sum(total_cost) AS DOUBLE) / CAST(sum(production_qty_kg) AS DOUBLE) END AS cost_per_kg
FROM cost_fact
GROUP BY target_month, factory_code
