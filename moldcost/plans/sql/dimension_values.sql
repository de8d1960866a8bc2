-- Canonical names present in the cost data, with their first and last month.
SELECT 'factory' AS dim, factory_name AS name, min(target_month) AS first_month, max(target_month) AS last_month
FROM cost_fact WHERE factory_name IS NOT NULL GROUP BY factory_name
UNION ALL
SELECT 'product', product_name, min(target_month), max(target_month)
FROM cost_fact WHERE product_name IS NOT NULL GROUP BY product_name
UNION ALL
SELECT 'customer', customer_name, min(target_month), max(target_month)
FROM cost_fact WHERE customer_name IS NOT NULL GROUP BY customer_name
