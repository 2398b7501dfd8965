WITH objects AS (
    SELECT *, strftime(reference_date, '%Y-%m') AS month
    FROM stored_approaches
    WHERE distance_km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, object_id ORDER BY distance_km, reference_date) = 1
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY distance_km, object_id))::INT AS place,
       object_id, name, reference_date, distance_km, is_hazardous
FROM objects
QUALIFY place <= 10
