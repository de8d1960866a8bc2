-- Each pool (month, factory, cost item) spread over products by hours, half up to the cent.
WITH ph AS (
    SELECT target_month, factory_code, product_code, sum(hours) AS hours FROM staged_lots GROUP BY ALL
),
fm AS (
    SELECT target_month, factory_code, sum(hours) AS fm_hours FROM ph GROUP BY ALL
),
parts AS (
    SELECT p.target_month, p.factory_code, p.cost_item, ph.product_code,
           CASE WHEN fm.fm_hours <> 0 THEN CAST(ph.hours AS DOUBLE) / CAST(fm.fm_hours AS DOUBLE) END AS share,
           CAST(p.amount * 100 AS HUGEINT) * CAST(ph.hours * 100 AS HUGEINT) AS n,
           CAST(fm.fm_hours * 100 AS HUGEINT) AS d
    FROM latest_pools p
    JOIN ph USING (target_month, factory_code)
    JOIN fm USING (target_month, factory_code)
)
SELECT target_month, factory_code, cost_item, product_code, share,
       CAST(CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                                  * 0.01 END AS DECIMAL(18, 2)) AS allocated
FROM parts
