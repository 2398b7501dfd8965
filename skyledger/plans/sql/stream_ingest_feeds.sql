SELECT file_name, date_key, entry_no, object_id, name, hazard_text, velocity_text, distance_text,
       ingestion_ts
FROM {{flatten_approaches}}
