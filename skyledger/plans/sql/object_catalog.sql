SELECT object_id, last(name ORDER BY reference_date) FILTER (name IS NOT NULL) AS name,
       count(*) AS approaches, min(reference_date) AS first_date, max(reference_date) AS last_date,
       last(diameter_km ORDER BY reference_date) FILTER (diameter_km IS NOT NULL) AS diameter_km,
       min(distance_km) AS min_distance_km,
       first(reference_date ORDER BY distance_km, reference_date) FILTER (distance_km IS NOT NULL)
           AS closest_date,
       max(velocity_kms) AS max_velocity_kms, count(*) FILTER (is_hazardous = 1) > 0 AS ever_hazardous
FROM stored_approaches
GROUP BY object_id
