SELECT *
FROM {{flatten_positions}}
WHERE timestamp_text IS NOT NULL AND latitude_text IS NOT NULL AND longitude_text IS NOT NULL
