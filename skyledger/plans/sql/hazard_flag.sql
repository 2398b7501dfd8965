SELECT file_name, date_no, entry_no, hazard_text, is_hazardous FROM {{shared/approach_rows}}
