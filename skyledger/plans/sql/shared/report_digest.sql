-- Each row of the five analyses by its item and leading figure.
SELECT 'positions_by_hour' AS analysis, hour_utc::VARCHAR AS item, NULL::VARCHAR AS reference_date,
       row_count AS figure
FROM {{positions_by_hour}}
UNION ALL
SELECT 'closest_approaches', object_id, reference_date, distance_km::BIGINT FROM {{closest_approaches}}
UNION ALL
SELECT 'monthly_distance', month, NULL, row_count FROM {{monthly_distance}}
UNION ALL
SELECT 'positions_by_quadrant', quadrant, NULL, row_count FROM {{positions_by_quadrant}}
UNION ALL
SELECT 'hazard_ranking', object_id, reference_date, velocity_rank FROM {{hazard_ranking}}
