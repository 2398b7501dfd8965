WITH labelled AS (
    SELECT *, strftime(reference_date, '%Y') AS in_year,
           CASE WHEN diameter_km IS NULL THEN 'unknown' WHEN diameter_km < 0.01 THEN 'tiny'
                WHEN diameter_km < 0.1 THEN 'small' WHEN diameter_km < 1 THEN 'medium'
                ELSE 'large' END AS size,
           if(is_hazardous = 1, 'SIM', 'NÃO') AS hazard
    FROM stored_approaches
)
SELECT coalesce(in_year, 'all') AS year, coalesce(size, 'all') AS size_class,
       coalesce(hazard, 'all') AS hazard_label, count(*) AS approaches,
       count(DISTINCT object_id) AS objects, min(distance_km) AS min_distance_km,
       avg(velocity_kms::DOUBLE) AS mean_velocity_kms
FROM labelled
GROUP BY CUBE (in_year, size, hazard)
HAVING approaches > 0
