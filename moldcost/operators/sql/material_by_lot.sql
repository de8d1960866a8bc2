-- Material cost per lot dated by production month, with the part booked in other months.
SELECT l.lot_id, l.target_month, l.factory_code, l.product_code,
       CAST(sum(b.amount) AS DECIMAL(18, 2)) AS material_cost,
       CAST(sum(CASE WHEN b.booked_month <> l.target_month THEN b.amount ELSE 0 END) AS DECIMAL(18, 2))
           AS other_month_cost,
       CAST(count(DISTINCT b.booking_id) AS BIGINT) AS n_bookings
FROM staged_bookings b JOIN staged_lots l USING (lot_id)
GROUP BY ALL
