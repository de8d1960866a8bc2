-- Mart against exploration view per month: row counts, five sums and the variance total.
WITH m AS (
    SELECT target_month, count(*) AS n, sum(direct_material_cost) AS dm, sum(indirect_cost) AS ind,
           sum(total_cost) AS tot, sum(budget_cost) AS bud, sum(production_qty_kg) AS kg,
           sum(total_cost) - sum(budget_cost) AS var
    FROM variance_mart GROUP BY target_month
),
v AS (
    SELECT target_month, count(*) AS n, sum(direct_material_cost) AS dm, sum(indirect_cost) AS ind,
           sum(total_cost) AS tot, sum(budget_cost) AS bud, sum(production_qty_kg) AS kg,
           sum(total_cost) - sum(budget_cost) AS var
    FROM cost_fact GROUP BY target_month
),
d AS (
    SELECT coalesce(m.target_month, v.target_month) AS target_month,
           CAST(coalesce(m.n, 0) - coalesce(v.n, 0) AS BIGINT) AS rows_diff,
           CAST(coalesce(m.dm, 0) - coalesce(v.dm, 0) AS DECIMAL(18, 2)) AS direct_material_diff,
           CAST(coalesce(m.ind, 0) - coalesce(v.ind, 0) AS DECIMAL(18, 2)) AS indirect_diff,
           CAST(coalesce(m.tot, 0) - coalesce(v.tot, 0) AS DECIMAL(18, 2)) AS total_diff,
           CAST(coalesce(m.bud, 0) - coalesce(v.bud, 0) AS DECIMAL(18, 2)) AS budget_diff,
           CAST(coalesce(m.kg, 0) - coalesce(v.kg, 0) AS DECIMAL(18, 2)) AS qty_kg_diff,
           CAST(coalesce(m.var, 0) - coalesce(v.var, 0) AS DECIMAL(18, 2)) AS variance_diff
    FROM m FULL OUTER JOIN v ON m.target_month = v.target_month
)
SELECT *, rows_diff = 0 AND direct_material_diff = 0 AND indirect_diff = 0 AND total_diff = 0 AND budget_diff = 0
          AND qty_kg_diff = 0 AND variance_diff = 0 AS equal
FROM d
