WITH fields AS (
    SELECT 'positions' AS dataset, unnest(['timestamp', 'latitude', 'longitude']) AS field
    UNION ALL
    SELECT 'approaches', unnest(['magnitude', 'diameter_min', 'diameter_max', 'velocity', 'distance'])
), cells AS (
    SELECT field, text, number
    FROM {{shared/position_rows}} UNPIVOT INCLUDE NULLS ((text, number) FOR field IN (
        (timestamp_text, "timestamp") AS "timestamp", (latitude_text, latitude) AS latitude,
        (longitude_text, longitude) AS longitude))
    UNION ALL
    SELECT field, text, number
    FROM {{shared/approach_rows}} UNPIVOT INCLUDE NULLS ((text, number) FOR field IN (
        (magnitude_text, magnitude) AS magnitude, (diameter_min_text, diameter_min) AS diameter_min,
        (diameter_max_text, diameter_max) AS diameter_max, (velocity_text, velocity) AS velocity,
        (distance_text, distance) AS distance))
)
SELECT dataset, field, count(cells.field) AS row_count, row_count - count(text) AS missing,
       count(text) - count(number) AS unparseable, count(number) AS parsed,
       min(number) AS min_value, max(number) AS max_value
FROM fields LEFT JOIN cells USING (field)
GROUP BY dataset, field
