-- Readings on the globe, each with the one before it and the great-circle distance between them.
SELECT *, timestamp_unix - before_unix AS step_s,
       2 * 6371 * asin(sqrt(pow(sin(radians(latitude - before_latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(before_latitude))
           * pow(sin(radians(longitude - before_longitude) / 2), 2))) AS step_km
FROM (
    SELECT timestamp_unix, latitude, longitude, lag(timestamp_unix) OVER track AS before_unix,
           lag(latitude) OVER track AS before_latitude, lag(longitude) OVER track AS before_longitude
    FROM stored_positions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW track AS (ORDER BY timestamp_unix)
)
