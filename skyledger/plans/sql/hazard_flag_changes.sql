SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY batch_id, line_no) AS change_no
FROM (
    SELECT batch_id, line_no, object_id, is_hazardous, lag(batch_id) OVER arrival AS previous_batch_id
    FROM staged_approaches
    WHERE object_id IS NOT NULL AND is_hazardous IS NOT NULL
    WINDOW arrival AS (PARTITION BY object_id ORDER BY batch_id, line_no)
    QUALIFY is_hazardous <> lag(is_hazardous) OVER arrival
)
