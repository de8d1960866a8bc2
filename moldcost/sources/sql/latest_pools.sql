-- Latest overhead pool amount per month, factory and cost item.
SELECT target_month, factory_code, cost_item, amount, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY target_month, factory_code, cost_item ORDER BY loaded_at DESC) AS rn
      FROM overhead_pools)
WHERE rn = 1
