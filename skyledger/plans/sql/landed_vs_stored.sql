WITH landed AS (
    SELECT timestamp_unix, file_name,
           try_cast(latitude::VARCHAR AS DECIMAL(10, 6)) AS landed_latitude,
           try_cast(longitude::VARCHAR AS DECIMAL(10, 6)) AS landed_longitude
    FROM {{shared/readings}}
    WHERE abs(latitude) < 9999 AND abs(longitude) < 9999
    QUALIFY row_number() OVER (PARTITION BY timestamp_unix ORDER BY file_name) = 1
)
SELECT timestamp_unix,
       CASE WHEN latitude IS NULL THEN 'landed_only' WHEN file_name IS NULL THEN 'stored_only'
            WHEN landed_latitude = latitude AND landed_longitude = longitude THEN 'same'
            ELSE 'differs' END AS status,
       file_name, landed_latitude - latitude AS latitude_diff,
       landed_longitude - longitude AS longitude_diff
FROM landed FULL JOIN stored_positions USING (timestamp_unix)
