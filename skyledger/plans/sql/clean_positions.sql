SELECT timestamp_unix, latitude, longitude, message, ingestion_ts, source, timestamp_utc, hour_utc,
       quadrant
FROM {{shared/position_rows}}
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY timestamp_unix ORDER BY file_name) = 1
