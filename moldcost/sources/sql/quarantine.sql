-- Rejected upload rows, one row per reason, identical rows counted.
WITH prod AS (
    SELECT 'production_lots' AS source_table, lot_id AS row_id, r.reason, source_file, loaded_at
    FROM production_lots
    CROSS JOIN LATERAL (SELECT unnest(list_filter([
        CASE WHEN factory_code NOT IN (SELECT factory_code FROM factories) THEN 'unknown_factory' END,
        CASE WHEN product_code NOT IN (SELECT product_code FROM products) THEN 'unknown_product' END,
        CASE WHEN qty_kg < 0 THEN 'negative_qty' END], lambda x: x IS NOT NULL)) AS reason) r
),
book AS (
    SELECT 'material_bookings' AS source_table, booking_id AS row_id, r.reason, CAST(NULL AS VARCHAR) AS source_file,
           loaded_at
    FROM material_bookings
    CROSS JOIN LATERAL (SELECT unnest(list_filter([
        CASE WHEN lot_id IS NULL THEN 'null_lot' END,
        CASE WHEN lot_id IS NOT NULL AND lot_id NOT IN (SELECT lot_id FROM production_lots) THEN 'unknown_lot' END,
        CASE WHEN amount IS NULL THEN 'null_amount' END], lambda x: x IS NOT NULL)) AS reason) r
)
SELECT source_table, row_id, reason, source_file, loaded_at, count(*) AS n_rows
FROM (SELECT * FROM prod UNION ALL SELECT * FROM book)
GROUP BY source_table, row_id, reason, source_file, loaded_at
