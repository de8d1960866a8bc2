-- One row per cell marker of every comment: position from 1, the four parts with surrounding space removed.
WITH m AS (
    SELECT comment_id,
           unnest(regexp_extract_all(text, '\[\[([^|\]]*)\|([^|\]]*)\|([^|\]]*)\|([^\]]*)\]\]', 0)) AS marker,
           unnest(generate_series(1, len(regexp_extract_all(text, '\[\[([^|\]]*)\|([^|\]]*)\|([^|\]]*)\|([^\]]*)\]\]',
                                                             0)))) AS position
    FROM report_comments
)
SELECT comment_id, CAST(position AS INTEGER) AS position,
       regexp_replace(regexp_extract(marker, '\[\[([^|\]]*)\|', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS value,
       regexp_replace(regexp_extract(marker, '\[\[[^|\]]*\|([^|\]]*)\|', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           AS factory_code,
       regexp_replace(regexp_extract(marker, '\[\[[^|\]]*\|[^|\]]*\|([^|\]]*)\|', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
           AS product_code,
       regexp_replace(regexp_extract(marker, '\[\[[^|\]]*\|[^|\]]*\|[^|\]]*\|([^\]]*)\]\]', 1),
                      '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS column_name
FROM m
