SELECT * FROM stored_approaches ORDER BY distance_km NULLS LAST, object_id, reference_date
