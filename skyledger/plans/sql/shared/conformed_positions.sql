-- Staged positions in the stored types, with their violations. Casting through text rounds a
-- double from its shortest form.
-- NaN is found as text, because DuckDB trusts Parquet statistics that omit it.
SELECT batch_id, line_no, unnest(c),
       list_filter([
           ['timestamp_unix', if(c.timestamp_unix IS NULL, 'missing', NULL)],
           ['timestamp_utc', if(c.timestamp_utc IS NULL, 'missing', NULL)],
           ['latitude', CASE WHEN coalesce(latitude::TEXT LIKE '%nan', true) THEN 'missing'
                             WHEN c.latitude IS NULL THEN 'too_large' END],
           ['longitude', CASE WHEN coalesce(longitude::TEXT LIKE '%nan', true) THEN 'missing'
                              WHEN c.longitude IS NULL THEN 'too_large' END],
           ['hour_utc', if(abs(hour_utc) > 99, 'too_large', NULL)],
           ['quadrant', if(length(quadrant) > 3, 'too_long', NULL)],
           ['message', if(length(message) > 50, 'too_long', NULL)],
           ['ingestion_ts', if(length(ingestion_ts) > 30, 'too_long', NULL)],
           ['source', if(length(source) > 50, 'too_long', NULL)]
       ], lambda v: v[2] IS NOT NULL) AS violations
FROM (
    SELECT *, {
        timestamp_unix: CASE WHEN timestamp_unix >= 0 AND timestamp_unix < 9e9
                             THEN try_cast(floor(timestamp_unix) AS BIGINT) END,
        timestamp_utc: date_trunc('second', make_timestamp(epoch_us(timestamp_utc))),
        latitude: try_cast(try_cast(latitude::VARCHAR AS DECIMAL(38, 6)) AS DECIMAL(10, 6)),
        longitude: try_cast(try_cast(longitude::VARCHAR AS DECIMAL(38, 6)) AS DECIMAL(10, 6)),
        hour_utc: hour_utc,
        quadrant: nullif(quadrant, ''),
        message: nullif(message, ''),
        ingestion_ts: nullif(ingestion_ts, ''),
        source: nullif(source, '')
    } AS c
    FROM staged_positions
)
