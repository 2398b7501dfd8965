WITH points AS (
    SELECT object_id, reference_date, distance_km, velocity_kms, diameter_km, is_hazardous
    FROM stored_approaches
    WHERE distance_km IS NOT NULL AND velocity_kms IS NOT NULL AND diameter_km IS NOT NULL
)
SELECT *
FROM points p
WHERE NOT EXISTS (
    FROM points q
    WHERE q.distance_km <= p.distance_km AND q.velocity_kms >= p.velocity_kms
      AND q.diameter_km >= p.diameter_km
      AND (q.distance_km < p.distance_km OR q.velocity_kms > p.velocity_kms
           OR q.diameter_km > p.diameter_km)
)
