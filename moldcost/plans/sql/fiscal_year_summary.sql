-- Cost, budget and variance per fiscal half and factory; the half holding 2026-10 is provisional.
WITH f AS (
    SELECT *, CAST(year(CAST(target_month - INTERVAL 3 MONTH AS DATE)) AS INTEGER) AS fiscal_year,
           CASE WHEN month(target_month) BETWEEN 4 AND 9 THEN 'H1' ELSE 'H2' END AS fiscal_half
    FROM cost_fact
)
SELECT fiscal_year, fiscal_half, factory_code,
       CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost, CAST(sum(budget_cost) AS DECIMAL(18, 2)) AS budget_cost,
       CAST(sum(total_cost) - sum(budget_cost) AS DECIMAL(18, 2)) AS variance,
       CASE WHEN sum(budget_cost) <> 0
            THEN CAST(sum(total_cost) - sum(budget_cost) AS DOUBLE) / CAST(sum(budget_cost) AS DOUBLE) END
           AS variance_rate,
       CAST(count(DISTINCT target_month) AS BIGINT) AS months,
       (fiscal_year = 2026 AND fiscal_half = 'H2') AS provisional
FROM f
GROUP BY fiscal_year, fiscal_half, factory_code
