SELECT * EXCLUDE (batch_id, line_no)
FROM {{conform_to_table}} ANTI JOIN stored_approaches USING (object_id, reference_date)
QUALIFY row_number() OVER (PARTITION BY object_id, reference_date ORDER BY batch_id, line_no) = 1
