SELECT make_timestamp(timestamp_unix * 1000000)::DATE AS track_date, count(*) AS steps,
       sum(step_s)::BIGINT AS tracked_s, sum(step_km) AS distance_km,
       distance_km / tracked_s AS mean_speed_kms
FROM {{shared/track_steps}}
WHERE step_s <= 600
GROUP BY track_date
