WITH placed AS (
    SELECT timestamp_unix, if(latitude = 90, 85, floor(latitude / 5) * 5)::INT AS cell_latitude,
           if(longitude = 180, -180, floor(longitude / 5) * 5)::INT AS cell_longitude
    FROM stored_positions
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT cell_latitude, cell_longitude, count(*) AS readings,
       count(DISTINCT floor(timestamp_unix / 86400)) AS days_seen,
       max(timestamp_unix) AS last_unix, max(wait_s) AS longest_wait_s
FROM (
    SELECT *, timestamp_unix - lag(timestamp_unix) OVER (
               PARTITION BY cell_latitude, cell_longitude ORDER BY timestamp_unix) AS wait_s
    FROM placed
)
GROUP BY ALL
