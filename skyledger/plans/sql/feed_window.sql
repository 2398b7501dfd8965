SELECT object_id, reference_date, (reference_date - DATE '2026-05-25')::INT AS days_ahead, name,
       distance_km, velocity_kms, is_hazardous
FROM stored_approaches
WHERE reference_date BETWEEN DATE '2026-05-25' AND DATE '2026-06-01'
