WITH steps AS {{shared/track_steps}},
between_readings AS (
    SELECT *, unnest(range(floor(before_unix / 60)::BIGINT * 60 + 60, timestamp_unix, 60)) AS minute_unix,
           (longitude - before_longitude + 540) % 360 - 180 AS eastward
    FROM steps
    WHERE step_s <= 600
)
SELECT minute_unix,
       before_latitude + (latitude - before_latitude)::DOUBLE * (minute_unix - before_unix) / step_s
           AS latitude,
       (((before_longitude + 540) * step_s + eastward * (minute_unix - before_unix))
           % (360 * step_s))::DOUBLE / step_s - 180 AS longitude,
       true AS interpolated
FROM between_readings
UNION ALL
SELECT timestamp_unix, latitude, if(longitude = 180, -180, longitude), false
FROM steps
WHERE timestamp_unix % 60 = 0
