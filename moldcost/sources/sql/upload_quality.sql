-- Health of each production upload file.
WITH rows_ AS (
    SELECT *, count(*) AS copies FROM production_lots GROUP BY ALL
),
corrected AS (
    SELECT lot_id FROM (SELECT DISTINCT lot_id, loaded_at FROM production_lots) GROUP BY lot_id HAVING count(*) >= 2
)
SELECT source_file,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT lot_id) AS BIGINT) AS lots,
       CAST(count(DISTINCT CASE WHEN lot_id IN (SELECT lot_id FROM corrected) THEN lot_id END) AS BIGINT)
           AS corrected_lots,
       CAST(sum(CASE WHEN loaded_at > CAST(date_trunc('month', produced_on) + INTERVAL 1 MONTH + INTERVAL 9 DAY
                                              AS TIMESTAMP) THEN copies ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN factory_code NOT IN (SELECT factory_code FROM factories)
                       OR product_code NOT IN (SELECT product_code FROM products)
                       OR qty_kg < 0 THEN copies ELSE 0 END) AS BIGINT) AS rejected_rows
FROM rows_
GROUP BY source_file
