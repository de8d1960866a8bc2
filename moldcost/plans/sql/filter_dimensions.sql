-- Cost, budget and variance by product for two customers at one factory, first half of fiscal 2026.
SELECT product_name, CAST(sum(total_cost) AS DECIMAL(18, 2)) AS total_cost,
       CAST(sum(budget_cost) AS DECIMAL(18, 2)) AS budget_cost,
       CAST(sum(total_cost) - sum(budget_cost) AS DECIMAL(18, 2)) AS cost_budget_variance
FROM cost_fact
WHERE target_month BETWEEN DATE '2026-04-01' AND DATE '2026-09-01'
  AND customer_name IN ('得意先01株式会社', '得意先02株式会社')
  AND factory_name IN ('北浜第一成形工場')
GROUP BY product_name
ORDER BY total_cost DESC NULLS LAST, product_name ASC NULLS LAST
LIMIT 200
