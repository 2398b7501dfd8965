WITH staged_approaches AS {{shared/entries_as_staged}}
SELECT * FROM stored_approaches WHERE strftime(reference_date, '%Y-%m') <> '2026-06'
UNION ALL
SELECT * EXCLUDE (batch_id, line_no)
FROM {{conform_to_table}}
WHERE strftime(reference_date, '%Y-%m') = '2026-06'
QUALIFY row_number() OVER (PARTITION BY object_id, reference_date ORDER BY line_no) = 1
