-- Additive lot measures per month, factory and product.
SELECT target_month, factory_code, product_code,
       sum(hours) AS hours,
       sum(qty_kg) AS qty,
       sum(coalesce(defect_kg, 0)) AS defect_kg,
       sum(CASE WHEN standard_hours IS NOT NULL THEN standard_hours ELSE 0 END) AS std_hours,
       sum(CASE WHEN standard_hours IS NOT NULL THEN hours ELSE 0 END) AS hours_with_std
FROM staged_lots
GROUP BY ALL
