-- Monthly cost fact per month, factory and product, with the additive lot measures.
WITH fm AS (
    SELECT target_month, factory_code, sum(hours) AS fm_hours FROM product_measures GROUP BY ALL
),
pool AS (
    SELECT target_month, factory_code, sum(amount) AS pool FROM latest_pools GROUP BY ALL
),
ind AS (
    SELECT ph.target_month, ph.factory_code, ph.product_code,
           CAST(pool.pool * 100 AS HUGEINT) * CAST(ph.hours * 100 AS HUGEINT) AS n,
           CAST(fm.fm_hours * 100 AS HUGEINT) AS d
    FROM product_measures ph
    JOIN fm USING (target_month, factory_code)
    JOIN pool USING (target_month, factory_code)
),
indirect AS (
    SELECT target_month, factory_code, product_code,
           CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                                 * 0.01 END AS indirect
    FROM ind
),
budget AS (
    SELECT target_month, factory_code, product_code, sum(allocated) AS budget FROM allocate_budget GROUP BY ALL
),
material AS (
    SELECT l.target_month, l.factory_code, l.product_code, sum(b.amount) AS material
    FROM staged_bookings b JOIN staged_lots l USING (lot_id)
    GROUP BY ALL
)
SELECT ph.target_month, ph.factory_code, f.factory_name, ph.product_code, p.product_name, c.customer_name,
       CAST(coalesce(material.material, 0) AS DECIMAL(18, 2)) AS direct_material_cost,
       CAST(coalesce(indirect.indirect, 0) AS DECIMAL(18, 2)) AS indirect_cost,
       CAST(coalesce(material.material, 0) + coalesce(indirect.indirect, 0) AS DECIMAL(18, 2)) AS total_cost,
       CAST(coalesce(budget.budget, 0) AS DECIMAL(18, 2)) AS budget_cost,
       CAST(ph.qty AS DECIMAL(18, 2)) AS production_qty_kg,
       ph.hours, ph.defect_kg, ph.std_hours, ph.hours_with_std
FROM product_measures ph
LEFT JOIN indirect USING (target_month, factory_code, product_code)
LEFT JOIN budget USING (target_month, factory_code, product_code)
LEFT JOIN material USING (target_month, factory_code, product_code)
LEFT JOIN factories f ON f.factory_code = ph.factory_code
LEFT JOIN products p ON p.product_code = ph.product_code
LEFT JOIN customers c ON c.customer_code = p.customer_code
