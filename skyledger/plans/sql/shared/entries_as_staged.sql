-- Complete feed entries as one staged batch, in order of arrival.
SELECT 0 AS batch_id, row_number() OVER (ORDER BY file_name, date_no, entry_no) AS line_no, *
FROM {{shared/approach_rows}}
WHERE is_complete
