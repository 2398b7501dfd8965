SELECT (floor(last_before / 3600)::BIGINT + 1) * 3600 AS gap_start,
       floor(first_after / 3600)::BIGINT * 3600 AS gap_end,
       (gap_end - gap_start) // 3600 AS missed_hours, last_before, first_after
FROM (
    SELECT lag(timestamp_unix) OVER (ORDER BY timestamp_unix) AS last_before,
           timestamp_unix AS first_after
    FROM stored_positions
)
WHERE missed_hours > 0
