SELECT object_id, reference_date, diameter_km, round(diameter_km * 1000, 1)::DECIMAL(11, 1) AS diameter_m
FROM stored_approaches
