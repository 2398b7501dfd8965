WITH position_docs AS {{shared/landed_positions}}
SELECT response_id, batch_stamp, ingestion_ts, source, parsed."timestamp" AS epoch, latitude, longitude
FROM {{shared/position_rows}} parsed JOIN position_docs USING (file_name)
