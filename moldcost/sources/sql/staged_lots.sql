-- Staged lots: accepted rows only, latest load per lot_id, dated by production month.
SELECT lot_id, CAST(date_trunc('month', produced_on) AS DATE) AS target_month, produced_on, factory_code,
       machine_code, product_code, worker_name, hours, standard_hours, qty_kg, defect_kg, source_file, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY loaded_at DESC) AS rn
    FROM production_lots
    WHERE factory_code IN (SELECT factory_code FROM factories)
      AND product_code IN (SELECT product_code FROM products)
      AND qty_kg >= 0
)
WHERE rn = 1
