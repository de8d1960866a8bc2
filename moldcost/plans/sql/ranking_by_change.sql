-- The five products whose total cost rose most against the same month last year.
WITH cur AS (
    SELECT product_name, sum(total_cost) AS v FROM cost_fact WHERE target_month = DATE '2026-09-01'
    GROUP BY product_name
),
prev AS (
    SELECT product_name, sum(total_cost) AS v FROM cost_fact WHERE target_month = DATE '2025-09-01'
    GROUP BY product_name
),
j AS (
    SELECT coalesce(cur.product_name, prev.product_name) AS product_name,
           CAST(coalesce(cur.v, 0) AS DECIMAL(18, 2)) AS value, CAST(coalesce(prev.v, 0) AS DECIMAL(18, 2)) AS previous
    FROM cur FULL OUTER JOIN prev ON cur.product_name IS NOT DISTINCT FROM prev.product_name
),
d AS (
    SELECT product_name, value, previous, CAST(value - previous AS DECIMAL(18, 2)) AS diff,
           CASE WHEN previous <> 0 THEN CAST(value - previous AS DOUBLE) / abs(CAST(previous AS DOUBLE)) END AS rate
    FROM j
)
SELECT CAST(row_number() OVER (ORDER BY diff DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS position,
       product_name, value, previous, diff, rate
FROM d
ORDER BY position
LIMIT 5
