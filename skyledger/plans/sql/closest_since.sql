WITH days AS (
    SELECT reference_date AS day, min(distance_km) AS nearest FROM stored_approaches GROUP BY day
)
SELECT object_id, reference_date, distance_km, max(day) AS since_date,
       (reference_date - since_date)::INT AS days_since, since_date IS NULL AS is_record
FROM stored_approaches LEFT JOIN days ON day < reference_date AND nearest <= distance_km
WHERE is_hazardous = 1 AND distance_km IS NOT NULL
GROUP BY object_id, reference_date, distance_km
