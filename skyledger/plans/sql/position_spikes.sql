SELECT timestamp_unix, latitude, longitude, step_km / step_s AS speed_in_kms,
       lead(step_km / step_s) OVER (ORDER BY timestamp_unix) AS speed_out_kms
FROM {{shared/track_steps}}
QUALIFY speed_in_kms > 10 AND speed_out_kms > 10
