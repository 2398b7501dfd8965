SELECT file_name, date_no, entry_no, time_text, velocity_text, distance_text FROM {{flatten_approaches}}
