-- Documents with a second and two numeric coordinates.
SELECT file_name, timestamp_unix, latitude, longitude
FROM {{shared/position_rows}}
WHERE timestamp_unix IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
