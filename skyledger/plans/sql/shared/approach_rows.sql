-- Every feed entry with its raw texts and its clean values.
SELECT *,
       object_id IS NOT NULL AND distance_text IS NOT NULL AND velocity_text IS NOT NULL
           AS is_complete,
       coalesce(time_text, date_key) AS approach_time,
       (nullif(diameter_min, 0) + nullif(diameter_max, 0)) / 2 AS diameter_km,
       velocity AS velocity_kms,
       distance AS distance_km,
       coalesce(lower(trim(hazard_text, ' ')) = 'true', false) AS is_hazardous,
       'nasa_neows' AS source
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('(.*)_text'), {{shared/number_pattern}})
                 AND isfinite(try_cast(COLUMNS('(.*)_text') AS DOUBLE))
                THEN try_cast(COLUMNS('(.*)_text') AS DOUBLE) END AS "\1"
    FROM {{flatten_approaches}}
)
