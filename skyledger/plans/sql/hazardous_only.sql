SELECT * FROM stored_approaches WHERE is_hazardous = 1
