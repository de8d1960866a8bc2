-- Every catalog metric from April of the current fiscal year to last month (today 2026-10-25).
SELECT DATE '2026-04-01' AS start_month, DATE '2026-09-01' AS end_month, false AS provisional,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(18, 2)) AS total_cost,
       CAST(coalesce(sum(direct_material_cost), 0) AS DECIMAL(18, 2)) AS direct_material_cost,
       CAST(coalesce(sum(indirect_cost), 0) AS DECIMAL(18, 2)) AS indirect_cost,
       CAST(coalesce(sum(budget_cost), 0) AS DECIMAL(18, 2)) AS budget_cost,
       CAST(coalesce(sum(total_cost), 0) - coalesce(sum(budget_cost), 0) AS DECIMAL(18, 2)) AS cost_budget_variance,
       CASE WHEN sum(budget_cost) <> 0
            THEN CAST(sum(total_cost) - sum(budget_cost) AS DOUBLE) / CAST(sum(budget_cost) AS DOUBLE) END
           AS cost_budget_variance_rate,
       CASE WHEN sum(production_qty_kg) <> 0
            THEN CAST(sum(total_cost) AS DOUBLE) / CAST(sum(production_qty_kg) AS DOUBLE) END AS cost_per_kg
FROM cost_fact
WHERE target_month BETWEEN DATE '2026-04-01' AND DATE '2026-09-01'
