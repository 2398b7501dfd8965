SELECT s.* REPLACE (c.timestamp_unix AS timestamp_unix,
                    make_timestamp(epoch_us(s.timestamp_utc)) AS timestamp_utc)
FROM staged_positions s JOIN {{shared/conformed_positions}} c USING (batch_id, line_no)
WHERE len(violations) = 0
QUALIFY row_number() OVER (PARTITION BY c.timestamp_unix ORDER BY batch_id, line_no) = 1
