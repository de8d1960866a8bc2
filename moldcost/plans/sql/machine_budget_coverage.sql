-- Machine-months up to 2026-10 where budgets and production fail to meet.
WITH h AS (
    SELECT target_month, factory_code, machine_code, sum(hours) AS hours FROM staged_lots GROUP BY ALL
),
j AS (
    SELECT coalesce(h.target_month, b.target_month) AS target_month, coalesce(h.factory_code, b.factory_code)
               AS factory_code, coalesce(h.machine_code, b.machine_code) AS machine_code,
           h.hours, b.amount AS budget, h.target_month IS NOT NULL AS has_lots, b.target_month IS NOT NULL AS has_budget
    FROM h FULL OUTER JOIN latest_budgets b
      ON h.target_month = b.target_month AND h.factory_code = b.factory_code AND h.machine_code = b.machine_code
),
g AS (
    SELECT *, CASE WHEN has_budget AND NOT has_lots THEN 'budget_without_production'
                   WHEN has_lots AND NOT has_budget THEN 'production_without_budget'
                   WHEN has_lots AND budget = 0 THEN 'zero_budget' END AS gap
    FROM j
)
SELECT target_month, factory_code, machine_code, gap, CAST(budget AS DECIMAL(18, 2)) AS budget,
       CAST(coalesce(hours, 0) AS DECIMAL(18, 2)) AS hours
FROM g
WHERE target_month <= DATE '2026-10-01' AND gap IS NOT NULL
