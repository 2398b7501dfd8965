-- Staged rows with a key and finite measures.
-- NaN is found as text, because DuckDB trusts Parquet statistics that omit it.
SELECT *
FROM staged_approaches
WHERE object_id IS NOT NULL AND reference_date IS NOT NULL
  AND NOT regexp_matches(distance_km::TEXT, 'nan|inf')
  AND NOT regexp_matches(velocity_kms::TEXT, 'nan|inf')
