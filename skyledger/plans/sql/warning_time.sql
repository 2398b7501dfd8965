WITH warned AS (
    SELECT coalesce(is_hazardous = 1, false) AS hazardous, distance_km,
           CASE WHEN regexp_full_match(ingestion_ts, {{shared/ingestion_pattern}})
                THEN reference_date - try_cast(ingestion_ts[:10] AS DATE) END::INT AS warning_days
    FROM stored_approaches
)
SELECT hazardous, warning_days, count(*) AS approaches, min(distance_km) AS min_distance_km,
       max(share) FILTER (warning_days IS NOT NULL) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY hazardous, warning_days IS NULL ORDER BY warning_days)
                  AS share
    FROM warned
)
GROUP BY ALL
