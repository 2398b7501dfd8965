SELECT dataset, batch_id, count(*) AS rows_read,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       count(*) FILTER (fate = 'stored') AS rows_already_stored,
       count(*) FILTER (fate = 'repeated') AS rows_repeated,
       count(*) FILTER (fate = 'inserted') AS rows_inserted
FROM (
    SELECT *, CASE WHEN len(violations) > 0 THEN 'rejected'
                   WHEN is_stored THEN 'stored'
                   WHEN row_number() OVER arrival > 1 THEN 'repeated'
                   ELSE 'inserted' END AS fate
    FROM {{shared/staged_fates}}
    WINDOW arrival AS (PARTITION BY dataset, row_key, len(violations) ORDER BY batch_id, line_no)
)
GROUP BY ALL
