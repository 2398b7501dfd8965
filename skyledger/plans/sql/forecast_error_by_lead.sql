-- NaN is found as text, because DuckDB trusts Parquet statistics that omit it.
WITH timed AS (
    SELECT *, try_cast(ingestion_ts AS TIMESTAMP) AS ingested_at
    FROM staged_approaches
    WHERE object_id IS NOT NULL AND reference_date IS NOT NULL
      AND distance_km > 0 AND distance_km < 1e17 AND distance_km::TEXT NOT LIKE '%nan'
      AND regexp_full_match(ingestion_ts, {{shared/ingestion_pattern}}) AND ingested_at IS NOT NULL
), errors AS (
    SELECT *, first(distance_km) OVER newest AS final_km, abs(distance_km - final_km) AS error_km
    FROM timed
    WINDOW newest AS (PARTITION BY object_id, reference_date
                      ORDER BY ingested_at DESC, batch_id DESC, line_no DESC)
    QUALIFY row_number() OVER newest > 1
)
SELECT (reference_date - ingested_at::DATE)::INT AS lead_days, count(*) AS forecasts,
       count(*) FILTER (error_km > 0) AS revised, avg(error_km) AS mean_error_km,
       max(error_km) AS max_error_km, avg(error_km / final_km) AS mean_relative_error
FROM errors
GROUP BY lead_days
