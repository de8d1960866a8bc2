-- First-half fiscal 2026 total cost by customer against the same months a year earlier.
WITH cur AS (
    SELECT customer_name, sum(total_cost) AS v FROM cost_fact
    WHERE target_month BETWEEN DATE '2026-04-01' AND DATE '2026-09-01' GROUP BY customer_name
),
prev AS (
    SELECT customer_name, sum(total_cost) AS v FROM cost_fact
    WHERE target_month BETWEEN DATE '2025-04-01' AND DATE '2025-09-01' GROUP BY customer_name
),
j AS (
    SELECT coalesce(cur.customer_name, prev.customer_name) AS customer_name,
           CAST(coalesce(cur.v, 0) AS DECIMAL(18, 2)) AS value, CAST(coalesce(prev.v, 0) AS DECIMAL(18, 2)) AS previous
    FROM cur FULL OUTER JOIN prev ON cur.customer_name IS NOT DISTINCT FROM prev.customer_name
)
SELECT customer_name, value, previous, CAST(value - previous AS DECIMAL(18, 2)) AS diff,
       CASE WHEN previous <> 0 THEN CAST(value - previous AS DOUBLE) / abs(CAST(previous AS DOUBLE)) END AS rate
FROM j
ORDER BY value DESC NULLS LAST, customer_name ASC NULLS LAST
LIMIT 200
