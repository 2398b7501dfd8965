-- NaN is found as text, because DuckDB trusts Parquet statistics that omit it.
SELECT batch_id, line_no, object_id, reference_date, distance_km,
       min(distance_km) OVER (PARTITION BY object_id ORDER BY batch_id, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_km
FROM staged_approaches
WHERE is_hazardous AND object_id IS NOT NULL AND reference_date IS NOT NULL
  AND NOT regexp_matches(distance_km::TEXT, 'nan|inf')
QUALIFY previous_km IS NULL OR distance_km < previous_km
