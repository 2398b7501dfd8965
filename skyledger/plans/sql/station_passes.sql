WITH sites AS (
    SELECT north::DECIMAL(10, 6) AS site_latitude, east::DECIMAL(10, 6) AS site_longitude
    FROM range(-60, 61, 20) n(north), range(-180, 161, 20) e(east)
), seen AS (
    SELECT site_latitude, site_longitude, timestamp_unix,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - site_latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(site_latitude))
               * pow(sin(radians(longitude - site_longitude) / 2), 2)))) AS km
    FROM stored_positions, sites
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND km <= 1500
), gaps AS (
    SELECT *, timestamp_unix - lag(timestamp_unix) OVER (
               PARTITION BY site_latitude, site_longitude ORDER BY timestamp_unix) AS gap_s
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 600) OVER (
               PARTITION BY site_latitude, site_longitude ORDER BY timestamp_unix) AS pass
    FROM gaps
)
SELECT site_latitude, site_longitude, min(timestamp_unix) AS start_unix,
       max(timestamp_unix) AS end_unix, end_unix - start_unix AS duration_s, count(*) AS readings,
       min(km) AS nearest_km, first(timestamp_unix ORDER BY km, timestamp_unix) AS nearest_unix,
       first(gap_s ORDER BY timestamp_unix) AS wait_s
FROM numbered
GROUP BY site_latitude, site_longitude, pass
