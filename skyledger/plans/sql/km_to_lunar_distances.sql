-- Rounded in whole metres, because DuckDB divides decimals as doubles.
SELECT object_id, reference_date, distance_km,
       (sign(distance_km) * (((abs(distance_km) * 1000)::HUGEINT + 19220) // 38440)
           * 0.0001)::DECIMAL(16, 4) AS lunar_distances
FROM stored_approaches
