-- Every quotable figure of every month, product rows and factory totals (product *).
SELECT target_month, factory_code, product_code, column_name, expected
FROM (SELECT target_month, factory_code, product_code, CAST(total_cost_man AS DECIMAL(18, 2)) AS total_cost_man, CAST(budget_cost_man AS DECIMAL(18, 2)) AS budget_cost_man, CAST(variance_man AS DECIMAL(18, 2)) AS variance_man, CAST(variance_pct AS DECIMAL(18, 2)) AS variance_pct, CAST(direct_material_share_pct AS DECIMAL(18, 2)) AS direct_material_share_pct, CAST(defect_rate_pct AS DECIMAL(18, 2)) AS defect_rate_pct, CAST(productivity_vs_standard AS DECIMAL(18, 2)) AS productivity_vs_standard, CAST(prior_year_cost_man AS DECIMAL(18, 2)) AS prior_year_cost_man, CAST(cost_yoy_man AS DECIMAL(18, 2)) AS cost_yoy_man, CAST(cost_yoy_pct AS DECIMAL(18, 2)) AS cost_yoy_pct, CAST(rank AS DECIMAL(18, 2)) AS rank FROM product_figures)
UNPIVOT INCLUDE NULLS (expected FOR column_name IN (total_cost_man, budget_cost_man, variance_man, variance_pct, direct_material_share_pct, defect_rate_pct, productivity_vs_standard, prior_year_cost_man, cost_yoy_man, cost_yoy_pct, rank))
UNION ALL
SELECT target_month, factory_code, product_code, column_name, expected
FROM (SELECT target_month, factory_code, product_code, CAST(product_count AS DECIMAL(18, 2)) AS product_count, CAST(over_budget_count AS DECIMAL(18, 2)) AS over_budget_count, CAST(no_budget_count AS DECIMAL(18, 2)) AS no_budget_count, CAST(total_cost_man AS DECIMAL(18, 2)) AS total_cost_man, CAST(budget_cost_man AS DECIMAL(18, 2)) AS budget_cost_man, CAST(variance_man AS DECIMAL(18, 2)) AS variance_man, CAST(variance_pct AS DECIMAL(18, 2)) AS variance_pct FROM factory_figures)
UNPIVOT INCLUDE NULLS (expected FOR column_name IN (product_count, over_budget_count, no_budget_count, total_cost_man, budget_cost_man, variance_man, variance_pct))
