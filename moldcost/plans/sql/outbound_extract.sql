-- The month's worst-ten rows and factory totals for report drafting; staff names become SHA-256 codes.
WITH m AS (SELECT * FROM variance_mart WHERE target_month = DATE '2026-09-01'),
staff AS (
    SELECT p.product_code, CASE WHEN c.sales_staff_name IS NOT NULL THEN sha256(c.sales_staff_name) END AS code
    FROM products p LEFT JOIN customers c ON c.customer_code = p.customer_code
)
SELECT 'product' AS kind, m.factory_code, m.product_code, m.customer_name, staff.code AS sales_staff_code,
       m.total_cost, m.cost_budget_variance_amount, m.cost_budget_variance_rate AS variance_rate,
       m.cost_budget_variance_rank AS rank
FROM m LEFT JOIN staff USING (product_code)
WHERE m.cost_budget_variance_rank <= 10
UNION ALL
SELECT 'factory', factory_code, NULL, NULL, NULL, CAST(sum(total_cost) AS DECIMAL(18, 2)),
       CAST(sum(cost_budget_variance_amount) AS DECIMAL(18, 2)),
       CASE WHEN sum(budget_cost) <> 0
            THEN CAST(sum(cost_budget_variance_amount) AS DOUBLE) / CAST(sum(budget_cost) AS DOUBLE) END,
       CAST(NULL AS BIGINT)
FROM m GROUP BY factory_code
