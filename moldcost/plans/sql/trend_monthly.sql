-- Monthly total cost and cost per kg of one product over the last twelve closed months.
SELECT target_month, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
       CASE WHEN sum(production_qty_kg) <> 0
            THEN CAST(sum(total_cost) AS DOUBLE) / CAST(sum(production_qty_kg) AS DOUBLE) END AS cost_per_kg
FROM cost_fact
WHERE target_month BETWEEN DATE '2025-10-01' AND DATE '2026-09-01' AND product_name = '樹脂部品P017'
GROUP BY target_month
ORDER BY target_month
