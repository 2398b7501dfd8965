SELECT make_timestamp(timestamp_unix // 3600 * 3600000000) AS hour_start, count(*) AS documents,
       count(DISTINCT timestamp_unix) AS readings,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude
FROM {{shared/readings}}
GROUP BY hour_start
