SELECT file_name, latitude, longitude, quadrant FROM {{shared/position_rows}}
