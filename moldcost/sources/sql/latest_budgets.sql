-- Latest machine budget and version per month, factory and machine.
SELECT target_month, factory_code, machine_code, amount, budget_version, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY target_month, factory_code, machine_code ORDER BY loaded_at DESC) AS rn
      FROM cost_budgets)
WHERE rn = 1
