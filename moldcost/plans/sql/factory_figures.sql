-- The seven quotable factory figures of every month.
WITH g AS (
    SELECT target_month, factory_code, count(*) AS n,
           count(*) FILTER (WHERE cost_budget_status = 'OVER_BUDGET') AS over_,
           count(*) FILTER (WHERE cost_budget_status = 'NO_BUDGET') AS none_,
           CAST(sum(total_cost) * 100 AS HUGEINT) AS t_c, CAST(sum(budget_cost) * 100 AS HUGEINT) AS b_c,
           CAST(sum(cost_budget_variance_amount) * 100 AS HUGEINT) AS v_c
    FROM variance_mart
    GROUP BY target_month, factory_code
)
SELECT target_month, factory_code, '*' AS product_code, CAST(n AS BIGINT) AS product_count, CAST(over_ AS BIGINT) AS over_budget_count,
       CAST(none_ AS BIGINT) AS no_budget_count,
       CAST(CAST(sign(t_c) * ((2 * abs(t_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS total_cost_man,
       CAST(CAST(sign(b_c) * ((2 * abs(b_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS budget_cost_man,
       CAST(CAST(sign(v_c) * ((2 * abs(v_c) + 100000) // 200000) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1))
           AS variance_man,
       CASE WHEN b_c <> 0 THEN CAST(CAST(sign(v_c) * sign(b_c) * ((2 * abs(v_c * 1000) + abs(b_c)) // (2 * abs(b_c)))
                                         AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(18, 1)) END AS variance_pct
FROM g
