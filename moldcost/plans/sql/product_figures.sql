-- The eleven quotable figures of every mart row, rounded half up exactly on cents.
WITH r AS (
    SELECT *,
           CAST(total_cost * 100 AS HUGEINT) AS t_c, CAST(budget_cost * 100 AS HUGEINT) AS b_c,
           CAST(cost_budget_variance_amount * 100 AS HUGEINT) AS v_c,
           CAST(direct_material_cost * 100 AS HUGEINT) AS dm_c, CAST(defect_kg * 100 AS HUGEINT) AS de_c,
           CAST(production_qty_kg * 100 AS HUGEINT) AS q_c, CAST(std_hours * 100 AS HUGEINT) AS sh_c,
           CAST(hours_with_std * 100 AS HUGEINT) AS hws_c, CAST(prior_year_total_cost * 100 AS HUGEINT) AS p_c,
           CAST(cost_yoy_amount * 100 AS HUGEINT) AS y_c
    FROM variance_mart_measures
)
SELECT target_month, factory_code, product_code, CAST(cost_budget_variance_rank AS DECIMAL(18, 2)) AS rank,
       CAST(CAST(sign(t_c) * ((2 * abs(t_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS total_cost_man,
       CAST(CAST(sign(b_c) * ((2 * abs(b_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS budget_cost_man,
       CAST(CAST(sign(v_c) * ((2 * abs(v_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS variance_man,
       CASE WHEN b_c <> 0 THEN CAST(CAST(sign(v_c) * sign(b_c) * ((2 * abs(v_c * 1000) + abs(b_c)) // (2 * abs(b_c)))
                                         AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1)) END AS variance_pct,
       CASE WHEN t_c <> 0 THEN CAST(CAST(sign(dm_c) * sign(t_c) * ((2 * abs(dm_c * 1000) + abs(t_c)) // (2 * abs(t_c)))
                                         AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1)) END AS direct_material_share_pct,
       CASE WHEN q_c <> 0 THEN CAST(CAST(sign(de_c) * sign(q_c) * ((2 * abs(de_c * 1000) + abs(q_c)) // (2 * abs(q_c)))
                                         AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1)) END AS defect_rate_pct,
       CASE WHEN hws_c <> 0 THEN CAST(CAST(sign(sh_c) * sign(hws_c)
                                           * ((2 * abs(sh_c * 100) + abs(hws_c)) // (2 * abs(hws_c)))
                                           AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) END AS productivity_vs_standard,
       CAST(CAST(sign(p_c) * ((2 * abs(p_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS prior_year_cost_man,
       CAST(CAST(sign(y_c) * ((2 * abs(y_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS cost_yoy_man,
       CASE WHEN p_c <> 0 THEN CAST(CAST(sign(y_c) * ((2 * abs(y_c * 1000) + abs(p_c)) // (2 * abs(p_c)))
                                         AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1)) END AS cost_yoy_pct
FROM r
