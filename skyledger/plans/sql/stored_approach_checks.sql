WITH stated AS (
    SELECT *, coalesce(make_timestamp(approach_unix * 1000000)::DATE,
                       if(regexp_full_match(approach_time, '\d{4}-\d\d-\d\d'),
                          try_cast(approach_time AS DATE), NULL)) AS stated_day
    FROM {{shared/timed_approaches}}
)
SELECT *
FROM (
    SELECT object_id, reference_date, unnest([
        if(stated_day IS NULL, 'time_unreadable', NULL),
        if(stated_day <> reference_date, 'time_on_other_day', NULL),
        if(distance_km <= 0 OR velocity_kms <= 0 OR diameter_km <= 0, 'measure_not_positive', NULL),
        if(is_hazardous IN (0, 1), NULL, 'flag_unknown'),
        if(regexp_full_match(ingestion_ts, {{shared/ingestion_pattern}})
           AND try_cast(ingestion_ts[:10] AS DATE) > reference_date, 'ingested_afterwards', NULL)
    ]) AS problem
    FROM stated
)
WHERE problem IS NOT NULL
