-- Material booked in the same, next, later or an earlier month than its production, per month and factory.
WITH j AS (
    SELECT l.target_month, l.factory_code, b.amount,
           (year(b.booked_month) * 12 + month(b.booked_month)) - (year(l.target_month) * 12 + month(l.target_month))
               AS lag
    FROM staged_bookings b JOIN staged_lots l USING (lot_id)
),
g AS (
    SELECT target_month, factory_code,
           coalesce(sum(amount) FILTER (WHERE lag = 0), 0) AS s, coalesce(sum(amount) FILTER (WHERE lag = 1), 0) AS n,
           coalesce(sum(amount) FILTER (WHERE lag >= 2), 0) AS l, coalesce(sum(amount) FILTER (WHERE lag < 0), 0) AS e
    FROM j GROUP BY target_month, factory_code
)
SELECT target_month, factory_code, CAST(s AS DECIMAL(18, 2)) AS same_month, CAST(n AS DECIMAL(18, 2)) AS next_month,
       CAST(l AS DECIMAL(18, 2)) AS later, CAST(e AS DECIMAL(18, 2)) AS earlier,
       CASE WHEN s + n + l + e <> 0 THEN CAST(n + l AS DOUBLE) / CAST(s + n + l + e AS DOUBLE) END AS lag_share
FROM g
