WITH position_docs AS {{shared/landed_positions}}
SELECT response_id, timestamp_unix, latitude, longitude, parsed.message
FROM {{shared/position_rows}} parsed JOIN position_docs USING (file_name)
