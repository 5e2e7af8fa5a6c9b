WITH per_table AS (
    SELECT 'raw_loans' AS table_name, to_json(t) AS counts FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            count(nullif(regexp_full_match(COLUMNS(*), '[\s\v\x85\pZ]*'), false))]
        FROM (SELECT * EXCLUDE (line_no) FROM raw_loans)) AS t
    UNION ALL
    SELECT 'raw_payments', to_json(t) FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            count(nullif(regexp_full_match(COLUMNS(*), '[\s\v\x85\pZ]*'), false))]
        FROM (SELECT * EXCLUDE (line_no, received_at) FROM raw_payments)) AS t
    UNION ALL
    SELECT 'stg_loans', to_json(t) FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            count(nullif(regexp_full_match(COLUMNS(*)::VARCHAR, '[\s\v\x85\pZ]*'), false))]
        FROM stg_loans) AS t
    UNION ALL
    SELECT 'stg_payments', to_json(t) FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
            count(nullif(regexp_full_match(COLUMNS(*)::VARCHAR, '[\s\v\x85\pZ]*'), false))]
        FROM stg_payments) AS t
)
SELECT
    table_name,
    column_name,
    n[1] AS row_count,
    n[1] - n[2] AS null_count,
    n[4] AS blank_count,
    n[3] AS distinct_count,
    (n[2] - n[4]) / nullif(n[1], 0) AS complete_share
FROM (
    SELECT table_name, unnest(json_keys(counts)) AS column_name,
        unnest(json_extract(counts, '$.*'))::BIGINT[] AS n
    FROM per_table
)
