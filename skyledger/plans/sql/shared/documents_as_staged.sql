-- Complete position documents as one staged batch, in order of arrival.
SELECT 0 AS batch_id, row_number() OVER (ORDER BY file_name) AS line_no, *
FROM {{shared/position_rows}}
WHERE is_complete
