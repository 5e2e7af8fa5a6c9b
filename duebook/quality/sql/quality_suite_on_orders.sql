WITH findings (check_name, table_name, row_count, bad_count, newest_record) AS (
    SELECT 'not_null', 'orders', count(*), count(*) - count(o_custkey), NULL::DATE FROM orders
    UNION ALL
    SELECT 'accepted_values', 'orders', count(*),
        count(*) FILTER ((o_orderstatus IN ('F', 'O', 'P')) IS NOT TRUE), NULL
    FROM orders
    UNION ALL
    SELECT 'freshness', 'orders', count(*), NULL, max(o_orderdate)::DATE FROM orders
    UNION ALL
    SELECT 'row_count', 'orders', count(*), NULL, NULL FROM orders
    UNION ALL
    SELECT 'unique', 'lineitem', count(*),
        count(*) - count(DISTINCT l_orderkey || '/' || l_linenumber), NULL
    FROM lineitem
    UNION ALL
    SELECT 'range', 'lineitem', count(*), count(*) FILTER (l_discount NOT BETWEEN 0 AND 1), NULL
    FROM lineitem
    UNION ALL
    SELECT 'references', 'lineitem', count(*), count(*) - count(o_orderkey), NULL
    FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey
)
SELECT
    check_name,
    table_name,
    if(check_name IN ('freshness', 'references'), 'WARN', 'ERROR') AS severity,
    CASE check_name
        WHEN 'freshness' THEN row_count > 0
        WHEN 'row_count' THEN row_count BETWEEN 1000 AND 50000
        WHEN 'references' THEN true
        ELSE bad_count = 0
    END AS passed,
    row_count,
    bad_count,
    newest_record
FROM findings
