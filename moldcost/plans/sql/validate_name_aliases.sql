-- Alias dictionary problems per (dim, alias): conflict, unknown canonical, repeated row.
WITH names AS (
    SELECT 'factory' AS dim, factory_name AS name FROM factories
    UNION SELECT 'product', product_name FROM products
    UNION SELECT 'customer', customer_name FROM customers
),
g AS (
    SELECT a.dim, a.alias, list_sort(list_distinct(list(a.canonical))) AS canonicals, count(*) AS n_rows,
           bool_or(n.name IS NULL) AS unknown
    FROM name_aliases a LEFT JOIN names n ON n.dim = a.dim AND n.name = a.canonical
    GROUP BY a.dim, a.alias
),
c AS (
    SELECT dim, alias, max(k) AS mx
    FROM (SELECT dim, alias, count(*) AS k FROM name_aliases GROUP BY dim, canonical, alias, source, updated_at)
    GROUP BY dim, alias
),
p AS (
    SELECT g.dim, g.alias, g.canonicals, g.n_rows,
           unnest(list_filter([CASE WHEN len(g.canonicals) >= 2 THEN 'conflict' END,
                               CASE WHEN g.unknown THEN 'unknown_canonical' END,
                               CASE WHEN c.mx > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS problem
    FROM g JOIN c USING (dim, alias)
)
SELECT dim, alias, problem, canonicals, CAST(n_rows AS BIGINT) AS n_rows FROM p
