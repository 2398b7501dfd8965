SELECT object_id, reference_date, count(*) AS sightings, count(*) FILTER (is_revision) AS revisions,
       first(distance_km ORDER BY batch_id, line_no) AS first_distance_km,
       last(distance_km ORDER BY batch_id, line_no) AS last_distance_km,
       first(velocity_kms ORDER BY batch_id, line_no) AS first_velocity_kms,
       last(velocity_kms ORDER BY batch_id, line_no) AS last_velocity_kms,
       max(distance_km) - min(distance_km) AS distance_spread_km
FROM (
    SELECT *, distance_km <> lag(distance_km) OVER arrival
              OR velocity_kms <> lag(velocity_kms) OVER arrival AS is_revision
    FROM {{shared/forecasts}}
    WINDOW arrival AS (PARTITION BY object_id, reference_date ORDER BY batch_id, line_no)
)
GROUP BY ALL
