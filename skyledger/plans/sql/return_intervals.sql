SELECT object_id, reference_date, (row_number() OVER earlier)::INT AS visit_no,
       lag(reference_date) OVER earlier AS previous_date,
       (reference_date - previous_date)::INT AS days_since,
       distance_km - lag(distance_km) OVER earlier AS distance_change_km,
       distance_km IS NOT NULL AND (distance_km < min(distance_km) OVER earlier) IS NOT FALSE
           AS is_nearest_yet
FROM stored_approaches
WINDOW earlier AS (PARTITION BY object_id ORDER BY reference_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY visit_no > 1
