WITH approach_feeds AS {{shared/landed_feeds}},
listed AS (
    SELECT *, (generate_subscripts(entry.close_approach_data, 1) - 1)::INT AS approach_no,
           unnest(entry.close_approach_data) AS approach
    FROM {{shared/feed_entries}}
), texts AS (
    SELECT *, entry.absolute_magnitude_h AS magnitude_text,
           approach.relative_velocity.kilometers_per_second AS velocity_kms_text,
           approach.miss_distance.kilometers AS distance_km_text
    FROM listed
)
SELECT response_id, date_key, entry_no, approach_no, entry.id AS object_id, entry.name AS name,
       approach.close_approach_date_full AS approach_time,
       CASE WHEN regexp_full_match(COLUMNS('(.*)_text'), {{shared/number_pattern}})
             AND isfinite(try_cast(COLUMNS('(.*)_text') AS DOUBLE))
            THEN try_cast(COLUMNS('(.*)_text') AS DOUBLE) END AS "\1"
FROM texts JOIN approach_feeds USING (file_name)
