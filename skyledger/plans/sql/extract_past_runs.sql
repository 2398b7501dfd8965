WITH used AS (
    SELECT *, row_number() OVER (PARTITION BY feed, run_at ORDER BY attempt, response_id) AS turn
    FROM {{shared/responses}}
    WHERE feed IN ('position', 'approach')
    QUALIFY turn <= 3
)
SELECT feed, run_at,
       if(feed = 'approach', run_at::DATE::VARCHAR, NULL) AS start_date,
       if(feed = 'approach', (run_at::DATE + 7)::VARCHAR, NULL) AS end_date,
       turn::INT AS attempts,
       if(succeeded, 'landed', 'failed') AS status,
       if(succeeded, response_id, NULL) AS response_id,
       if(succeeded, replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), NULL)
           AS ingestion_ts
FROM used
QUALIFY row_number() OVER (PARTITION BY feed, run_at
                           ORDER BY succeeded DESC, if(succeeded, turn, -turn)) = 1
