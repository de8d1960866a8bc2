-- Last month's budget variance by product for one customer against the month before.
WITH cur AS (
    SELECT product_name, sum(total_cost) - sum(budget_cost) AS v FROM cost_fact
    WHERE target_month = DATE '2026-09-01' AND customer_name = '得意先03株式会社' GROUP BY product_name
),
prev AS (
    SELECT product_name, sum(total_cost) - sum(budget_cost) AS v FROM cost_fact
    WHERE target_month = DATE '2026-08-01' AND customer_name = '得意先03株式会社' GROUP BY product_name
),
j AS (
    SELECT coalesce(cur.product_name, prev.product_name) AS product_name,
           CAST(coalesce(cur.v, 0) AS DECIMAL(18, 2)) AS value, CAST(coalesce(prev.v, 0) AS DECIMAL(18, 2)) AS previous
    FROM cur FULL OUTER JOIN prev ON cur.product_name IS NOT DISTINCT FROM prev.product_name
)
SELECT product_name, value, previous, CAST(value - previous AS DECIMAL(18, 2)) AS diff,
       CASE WHEN previous <> 0 THEN CAST(value - previous AS DOUBLE) / abs(CAST(previous AS DOUBLE)) END AS rate
FROM j
ORDER BY value DESC NULLS LAST, product_name ASC NULLS LAST
LIMIT 200
