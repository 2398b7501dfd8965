WITH loaded_positions AS {{load_positions}},
loaded_approaches AS {{load_approaches}}
SELECT *
FROM (
    WITH stored_positions AS (FROM loaded_positions), stored_approaches AS (FROM loaded_approaches)
    SELECT * FROM {{shared/report_digest}}
)
