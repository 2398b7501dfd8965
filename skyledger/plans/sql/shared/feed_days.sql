-- One row per date key of a feed.
SELECT *, CASE WHEN regexp_full_match(date_key, '\d{4}-\d\d-\d\d') THEN try_cast(date_key AS DATE) END
              AS reference_date
FROM (
    SELECT file_name, _ingestion_ts AS ingestion_ts,
           (generate_subscripts(map_keys(near_earth_objects), 1) - 1)::INT AS date_no,
           unnest(map_keys(near_earth_objects)) AS date_key,
           unnest(map_values(near_earth_objects)) AS entries
    FROM approach_feeds
)
