-- Staged approaches in the stored types, with their violations. Casting through text rounds a
-- double from its shortest form.
-- NaN is found as text, because DuckDB trusts Parquet statistics that omit it.
SELECT batch_id, line_no, unnest(c),
       list_filter([
           ['object_id', CASE WHEN c.object_id IS NULL THEN 'missing'
                              WHEN length(object_id) > 20 THEN 'too_long' END],
           ['name', if(length(name) > 200, 'too_long', NULL)],
           ['reference_date', if(reference_date IS NULL, 'missing', NULL)],
           ['approach_time', if(length(approach_time) > 50, 'too_long', NULL)],
           ['diameter_km', if(diameter_km::TEXT NOT LIKE '%nan'
                AND c.diameter_km IS NULL, 'too_large', NULL)],
           ['velocity_kms', if(velocity_kms::TEXT NOT LIKE '%nan'
                AND c.velocity_kms IS NULL, 'too_large', NULL)],
           ['distance_km', if(distance_km::TEXT NOT LIKE '%nan'
                AND c.distance_km IS NULL, 'too_large', NULL)],
           ['magnitude', if(magnitude::TEXT NOT LIKE '%nan'
                AND c.magnitude IS NULL, 'too_large', NULL)],
           ['ingestion_ts', if(length(ingestion_ts) > 30, 'too_long', NULL)],
           ['source', if(length(source) > 50, 'too_long', NULL)]
       ], lambda v: v[2] IS NOT NULL) AS violations
FROM (
    SELECT *, {
        object_id: nullif(object_id, ''),
        name: nullif(name, ''),
        reference_date: reference_date,
        approach_time: nullif(approach_time, ''),
        diameter_km: try_cast(try_cast(diameter_km::VARCHAR AS DECIMAL(38, 6)) AS DECIMAL(12, 6)),
        velocity_kms: try_cast(try_cast(velocity_kms::VARCHAR AS DECIMAL(38, 6)) AS DECIMAL(12, 6)),
        distance_km: try_cast(try_cast(distance_km::VARCHAR AS DECIMAL(38, 3)) AS DECIMAL(20, 3)),
        is_hazardous: if(is_hazardous, 1, 0),
        magnitude: try_cast(try_cast(magnitude::VARCHAR AS DECIMAL(38, 3)) AS DECIMAL(8, 3)),
        ingestion_ts: nullif(ingestion_ts, ''),
        source: nullif(source, '')
    } AS c
    FROM staged_approaches
)
