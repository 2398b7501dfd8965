WITH covered AS (
    SELECT DISTINCT reference_date AS day
    FROM {{shared/feed_days}}
    WHERE entries IS NOT NULL AND reference_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM covered
)
SELECT calendar.day AS window_start, calendar.day + 7 AS window_end, 0 AS attempts, 'planned' AS status
FROM calendar ASOF JOIN covered ON calendar.day >= covered.day
WHERE (calendar.day - covered.day) % 8 = 1
