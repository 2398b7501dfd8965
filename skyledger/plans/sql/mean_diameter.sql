SELECT file_name, date_no, entry_no, diameter_min_text, diameter_max_text, diameter_km
FROM {{shared/approach_rows}}
