SELECT *, count(*) OVER (PARTITION BY object_id, reference_date) AS copies
FROM staged_approaches
QUALIFY row_number() OVER (PARTITION BY object_id, reference_date ORDER BY batch_id, line_no) = 1
