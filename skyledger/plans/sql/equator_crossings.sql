SELECT *, (before_unix - lag(before_unix) OVER crossings) + (offset_s - lag(offset_s) OVER crossings)
              AS since_previous_s
FROM (
    SELECT before_unix, timestamp_unix AS after_unix,
           step_s * (before_latitude / (before_latitude - latitude))::DOUBLE AS offset_s
    FROM {{shared/track_steps}}
    WHERE step_s <= 600 AND before_latitude < 0 AND latitude >= 0
)
WINDOW crossings AS (ORDER BY before_unix)
