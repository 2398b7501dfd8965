SELECT object_id, reference_date, distance_km, velocity_kms, magnitude,
       round(distance_km)::DECIMAL(18, 0) AS reported_km,
       round(velocity_kms, 3)::DECIMAL(10, 3) AS reported_kms,
       round(magnitude, 2)::DECIMAL(8, 2) AS reported_magnitude
FROM stored_approaches
