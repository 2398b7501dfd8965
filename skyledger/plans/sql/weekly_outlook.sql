SELECT reference_date - days_back::INT AS run_date, count(*) AS approaches,
       count(DISTINCT object_id) AS objects,
       count(DISTINCT object_id) FILTER (is_hazardous = 1) AS hazardous_objects,
       min(distance_km) AS min_distance_km,
       first(object_id ORDER BY distance_km, object_id) FILTER (distance_km IS NOT NULL)
           AS nearest_object_id
FROM (SELECT *, unnest(range(8)) AS days_back FROM stored_approaches)
GROUP BY run_date
