WITH newest AS (
    SELECT * EXCLUDE (batch_id, line_no)
    FROM {{conform_to_table}}
    QUALIFY row_number() OVER (PARTITION BY object_id, reference_date
                               ORDER BY batch_id DESC, line_no DESC) = 1
), changed AS (
    SELECT * EXCLUDE (ingestion_ts, source) FROM newest
    EXCEPT
    SELECT * EXCLUDE (ingestion_ts, source) FROM stored_approaches
)
SELECT newest.*, if(old.object_id IS NULL, 'inserted', 'updated') AS action
FROM newest SEMI JOIN changed USING (object_id, reference_date)
LEFT JOIN stored_approaches AS old USING (object_id, reference_date)
UNION ALL
SELECT *, 'unchanged' FROM stored_approaches ANTI JOIN changed USING (object_id, reference_date)
