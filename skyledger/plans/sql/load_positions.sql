SELECT * REPLACE (make_timestamp(epoch_us(timestamp_utc)) AS timestamp_utc) FROM stored_positions
UNION ALL
SELECT * EXCLUDE (batch_id, line_no, violations)
FROM {{shared/conformed_positions}} ANTI JOIN stored_positions USING (timestamp_unix)
WHERE len(violations) = 0
QUALIFY row_number() OVER (PARTITION BY timestamp_unix ORDER BY batch_id, line_no) = 1
