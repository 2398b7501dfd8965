SELECT *
FROM (
    SELECT timestamp_unix, unnest([
        if(abs(latitude) <= 90, NULL, 'latitude_range'),
        if(abs(longitude) <= 180, NULL, 'longitude_range'),
        if(epoch_us(timestamp_utc) = timestamp_unix * 1000000, NULL, 'timestamp'),
        if(hour_utc = hour(make_timestamp(timestamp_unix * 1000000)), NULL, 'hour'),
        if(quadrant = if(latitude >= 0, 'N', 'S') || if(longitude >= 0, 'E', 'W'), NULL, 'quadrant')
    ]) AS problem
    FROM stored_positions
)
WHERE problem IS NOT NULL
