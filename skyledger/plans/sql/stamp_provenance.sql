SELECT response_id, file_name, _ingestion_ts AS ingestion_ts, _source AS source
FROM {{shared/landed_positions}}
