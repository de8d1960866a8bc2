-- Staged bookings: tied to an uploaded lot, with an amount, once each, dated by the lot's latest load.
SELECT DISTINCT b.booking_id, b.lot_id, b.material_code, b.booked_month,
       CAST(date_trunc('month', m.produced_on) AS DATE) AS target_month, b.amount, b.loaded_at
FROM material_bookings b
JOIN (SELECT lot_id, arg_max(produced_on, loaded_at) AS produced_on FROM production_lots GROUP BY lot_id) m
  USING (lot_id)
WHERE b.amount IS NOT NULL
