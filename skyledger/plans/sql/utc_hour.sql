SELECT file_name, timestamp_unix, hour_utc FROM {{shared/position_rows}}
