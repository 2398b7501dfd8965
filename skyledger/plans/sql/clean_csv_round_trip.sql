-- NaN is found as text, because DuckDB trusts Parquet statistics that omit it.
SELECT nullif(object_id, '') AS object_id,
       nullif(name, '') AS name,
       reference_date,
       nullif(approach_time, '') AS approach_time,
       if(diameter_km::TEXT LIKE '%nan', NULL, diameter_km) AS diameter_km,
       if(velocity_kms::TEXT LIKE '%nan', NULL, velocity_kms) AS velocity_kms,
       if(distance_km::TEXT LIKE '%nan', NULL, distance_km) AS distance_km,
       is_hazardous,
       if(magnitude::TEXT LIKE '%nan', NULL, magnitude) AS magnitude,
       nullif(ingestion_ts, '') AS ingestion_ts,
       nullif(source, '') AS source
FROM staged_approaches
