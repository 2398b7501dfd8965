SELECT file_name, date_no, entry_no, time_text, date_key, approach_time FROM {{shared/approach_rows}}
