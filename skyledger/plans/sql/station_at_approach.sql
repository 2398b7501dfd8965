SELECT object_id, reference_date, approach_unix, timestamp_unix AS position_unix, latitude, longitude,
       approach_unix - timestamp_unix AS age_s
FROM (
    SELECT * REPLACE (coalesce(approach_unix, epoch(reference_date)::BIGINT) AS approach_unix)
    FROM {{shared/timed_approaches}}
) ASOF LEFT JOIN stored_positions ON approach_unix >= timestamp_unix
