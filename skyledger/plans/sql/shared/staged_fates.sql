-- Every staged row of both datasets with its key as text, its violations and whether it is stored.
SELECT 'positions' AS dataset, batch_id, line_no, [timestamp_unix::VARCHAR] AS row_key, violations,
       EXISTS (FROM stored_positions s WHERE s.timestamp_unix = c.timestamp_unix) AS is_stored
FROM {{shared/conformed_positions}} c
UNION ALL
SELECT 'approaches', batch_id, line_no, [object_id, reference_date::VARCHAR], violations,
       EXISTS (FROM stored_approaches s
               WHERE s.object_id = c.object_id AND s.reference_date = c.reference_date)
FROM {{shared/conformed_approaches}} c
