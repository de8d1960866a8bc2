-- Products started or stopped against the same month a year earlier, per month and factory.
WITH before_ AS (
    SELECT CAST(target_month + INTERVAL 12 MONTH AS DATE) AS target_month, factory_code, product_code, total_cost
    FROM cost_fact
),
j AS (
    SELECT coalesce(n.target_month, b.target_month) AS target_month, coalesce(n.factory_code, b.factory_code)
               AS factory_code, n.total_cost AS now_cost, b.total_cost AS before_cost
    FROM cost_fact n FULL OUTER JOIN before_ b
      ON n.target_month = b.target_month AND n.factory_code = b.factory_code AND n.product_code = b.product_code
)
SELECT target_month, factory_code,
       CAST(count(*) FILTER (WHERE before_cost IS NULL) AS BIGINT) AS new_products,
       CAST(coalesce(sum(now_cost) FILTER (WHERE before_cost IS NULL), 0) AS DECIMAL(18, 2)) AS new_cost,
       CAST(count(*) FILTER (WHERE now_cost IS NULL) AS BIGINT) AS lost_products,
       CAST(coalesce(sum(before_cost) FILTER (WHERE now_cost IS NULL), 0) AS DECIMAL(18, 2)) AS lost_cost
FROM j
WHERE target_month >= DATE '2024-04-01' AND target_month <= (SELECT max(target_month) FROM cost_fact)
GROUP BY target_month, factory_code
