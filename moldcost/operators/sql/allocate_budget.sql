-- Each machine-month budget spread over the products made on the machine, half up to the cent.
WITH mph AS (
    SELECT target_month, factory_code, machine_code, product_code, sum(hours) AS hours
    FROM staged_lots GROUP BY ALL
),
mh AS (
    SELECT target_month, factory_code, machine_code, sum(hours) AS machine_hours FROM mph GROUP BY ALL
),
parts AS (
    SELECT b.target_month, b.factory_code, b.machine_code, mph.product_code,
           CASE WHEN mh.machine_hours <> 0 THEN CAST(mph.hours AS DOUBLE) / CAST(mh.machine_hours AS DOUBLE) END
               AS share,
           CAST(b.amount * 100 AS HUGEINT) * CAST(mph.hours * 100 AS HUGEINT) AS n,
           CAST(mh.machine_hours * 100 AS HUGEINT) AS d
    FROM latest_budgets b
    JOIN mph USING (target_month, factory_code, machine_code)
    JOIN mh USING (target_month, factory_code, machine_code)
)
SELECT target_month, factory_code, machine_code, product_code, share,
       CAST(CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                                  * 0.01 END AS DECIMAL(18, 2)) AS allocated
FROM parts
