WITH counts AS (
    SELECT 'positions' AS dataset, (SELECT count(*) FROM position_docs) AS documents,
           NULL::BIGINT AS rows_declared, count(*) AS rows_read,
           count(*) FILTER (NOT is_complete) AS rows_incomplete,
           (SELECT count(*) FROM {{clean_positions}}) AS rows_kept
    FROM {{shared/position_rows}}
    UNION ALL
    SELECT 'approaches', (SELECT count(*) FROM approach_feeds),
           (SELECT sum(try_cast(element_count AS BIGINT))::BIGINT
            FROM approach_feeds WHERE regexp_full_match(element_count, '\d{1,9}')),
           count(*), count(*) FILTER (NOT is_complete), (SELECT count(*) FROM {{clean_approaches}})
    FROM {{shared/approach_rows}}
)
SELECT * EXCLUDE (rows_kept), rows_read - rows_incomplete - rows_kept AS rows_repeated, rows_kept
FROM counts
