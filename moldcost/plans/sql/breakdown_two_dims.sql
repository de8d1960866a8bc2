-- Fiscal 2025 budget variance by factory and customer, largest overrun first, at most 200 rows.
SELECT factory_name, customer_name,
       CAST(sum(total_cost) - sum(budget_cost) AS DECIMAL(18, 2)) AS cost_budget_variance
FROM cost_fact
WHERE target_month BETWEEN DATE '2025-04-01' AND DATE '2026-03-01'
GROUP BY factory_name, customer_name
ORDER BY cost_budget_variance DESC NULLS LAST, factory_name ASC NULLS LAST, customer_name ASC NULLS LAST
LIMIT 200
