WITH fates AS {{shared/staged_fates}},
batches AS (
    SELECT batch_id, count(*) FILTER (len(violations) > 0) AS unfit_rows FROM fates GROUP BY batch_id
), inserted AS (
    SELECT batch_id, dataset
    FROM fates JOIN batches USING (batch_id)
    WHERE unfit_rows = 0 AND NOT is_stored
    QUALIFY row_number() OVER (PARTITION BY dataset, row_key ORDER BY batch_id, line_no) = 1
)
SELECT batch_id, if(unfit_rows = 0, 'committed', 'rolled_back') AS status, unfit_rows,
       count(*) FILTER (dataset = 'positions') AS positions_inserted,
       count(*) FILTER (dataset = 'approaches') AS approaches_inserted
FROM batches LEFT JOIN inserted USING (batch_id)
GROUP BY ALL
