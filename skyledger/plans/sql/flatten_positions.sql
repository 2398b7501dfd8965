SELECT file_name, "timestamp" AS timestamp_text,
       iss_position.latitude AS latitude_text, iss_position.longitude AS longitude_text,
       message, _ingestion_ts AS ingestion_ts, _source AS source
FROM position_docs
