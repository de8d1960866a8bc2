-- Last month's total cost of one factory by product, largest first, at most 200 rows.
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER)
           AS position, product_name, total_cost
FROM (SELECT product_name, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost
      FROM cost_fact
      WHERE target_month = DATE '2026-09-01' AND factory_name = '北浜第一成形工場'
      GROUP BY product_name)
ORDER BY position
LIMIT 200
