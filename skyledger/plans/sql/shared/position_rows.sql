-- Every position document with its raw texts and its clean values.
SELECT *,
       timestamp_text IS NOT NULL AND latitude_text IS NOT NULL AND longitude_text IS NOT NULL
           AS is_complete,
       CASE WHEN "timestamp" >= 0 AND "timestamp" < 9e9 THEN floor("timestamp")::BIGINT END
           AS timestamp_unix,
       make_timestamp(timestamp_unix * 1000000) AS timestamp_utc,
       hour(timestamp_utc)::INT AS hour_utc,
       if(latitude >= 0, 'N', 'S') || if(longitude >= 0, 'E', 'W') AS quadrant
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('(.*)_text'), {{shared/number_pattern}})
                 AND isfinite(try_cast(COLUMNS('(.*)_text') AS DOUBLE))
                THEN try_cast(COLUMNS('(.*)_text') AS DOUBLE) END AS "\1"
    FROM {{flatten_positions}}
)
