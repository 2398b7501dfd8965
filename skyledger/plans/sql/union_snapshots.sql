SELECT file_name, timestamp_unix, latitude, longitude, is_complete
FROM (
    SELECT * FROM {{shared/position_rows}}
    UNION ALL
    SELECT * FROM (
        WITH position_docs AS {{shared/landed_positions}} SELECT * FROM {{shared/position_rows}}
    )
)
