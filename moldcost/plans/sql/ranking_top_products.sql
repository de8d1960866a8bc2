-- Company-wide top ten products by total cost in fiscal 2025.
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER)
           AS position, product_name, total_cost
FROM (SELECT product_name, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost FROM cost_fact
      WHERE target_month BETWEEN DATE '2025-04-01' AND DATE '2026-03-01' GROUP BY product_name)
ORDER BY position
LIMIT 10
