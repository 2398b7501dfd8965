SELECT file_name, timestamp_text, timestamp_unix, timestamp_utc FROM {{shared/position_rows}}
