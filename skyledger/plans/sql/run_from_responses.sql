WITH position_docs AS {{shared/landed_positions}},
approach_feeds AS {{shared/landed_feeds}},
staged_positions AS {{shared/documents_as_staged}},
staged_approaches AS {{shared/entries_as_staged}},
received AS (
    SELECT 'positions' AS dataset, count(*) AS responses, count(*) FILTER (succeeded) AS documents,
           documents AS rows_read
    FROM {{shared/responses}}
    WHERE feed = 'position'
    UNION ALL
    SELECT 'approaches', count(*), count(*) FILTER (succeeded),
           (SELECT count(*) FROM {{shared/feed_entries}})
    FROM {{shared/responses}}
    WHERE feed = 'approach'
), loaded AS (
    SELECT received.*, count(line_no) AS complete, count(*) FILTER (len(violations) = 0) AS fitting,
           count(DISTINCT row_key) FILTER (len(violations) = 0) AS rows_inserted
    FROM received LEFT JOIN {{shared/staged_fates}} USING (dataset)
    GROUP BY ALL
)
SELECT dataset, responses, documents, rows_read, rows_read - complete AS rows_incomplete,
       complete - fitting AS rows_rejected, fitting - rows_inserted AS rows_repeated, rows_inserted
FROM loaded
