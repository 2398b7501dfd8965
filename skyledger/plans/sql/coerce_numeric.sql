SELECT file_name, latitude_text, latitude, longitude_text, longitude FROM {{shared/position_rows}}
