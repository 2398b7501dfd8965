SELECT file_name, date_no, date_key, reference_date, entry_no,
       entry.id AS object_id,
       entry.name AS name,
       entry.is_potentially_hazardous_asteroid AS hazard_text,
       entry.absolute_magnitude_h AS magnitude_text,
       entry.estimated_diameter.kilometers.estimated_diameter_min AS diameter_min_text,
       entry.estimated_diameter.kilometers.estimated_diameter_max AS diameter_max_text,
       entry.close_approach_data[1].close_approach_date_full AS time_text,
       entry.close_approach_data[1].relative_velocity.kilometers_per_second AS velocity_text,
       entry.close_approach_data[1].miss_distance.kilometers AS distance_text,
       ingestion_ts
FROM {{shared/feed_entries}}
