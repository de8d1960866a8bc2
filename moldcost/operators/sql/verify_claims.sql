-- A verdict for each marker of each dated comment against the recomputed figure of its cell.
WITH c AS (
    SELECT claims.*, d.target_month FROM claims JOIN dated_comments d USING (comment_id)
),
j AS (
    SELECT c.comment_id, c.position, c.value, c.column_name, e.expected, e.column_name IS NOT NULL AS cell,
           regexp_replace(c.value, '^\++', '') AS bare
    FROM c LEFT JOIN expected_figures e
      ON e.target_month = c.target_month AND e.factory_code = c.factory_code AND e.product_code = c.product_code
     AND e.column_name = c.column_name
),
v AS (
    SELECT *, regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?') AS is_number FROM j
)
SELECT comment_id, position,
       CASE WHEN NOT cell THEN 'unknown_cell'
            WHEN NOT is_number THEN 'not_a_number'
            WHEN expected IS NULL THEN 'expected_null'
            WHEN CAST(bare AS DECIMAL(38, 10)) <> expected THEN 'mismatch'
            WHEN column_name IN ('variance_man', 'variance_pct', 'cost_yoy_man', 'cost_yoy_pct') AND expected <> 0
                 AND NOT ((expected > 0 AND starts_with(value, '+')) OR (expected < 0 AND starts_with(value, '-')))
                THEN 'missing_sign'
            ELSE 'pass' END AS verdict,
       cell AS checked, expected
FROM v
