WITH lags AS (
    SELECT make_timestamp(epoch_us(timestamp_utc))::DATE AS reading_date,
           CASE WHEN regexp_full_match(ingestion_ts, {{shared/ingestion_pattern}})
                THEN epoch(try_cast(ingestion_ts[:19] AS TIMESTAMP))::BIGINT - timestamp_unix END AS lag_s
    FROM stored_positions
), days AS (
    SELECT reading_date, count(*) AS row_count, count(*) - count(lag_s) AS unreadable,
           count(*) FILTER (lag_s > 3600) AS late_rows,
           list(lag_s ORDER BY lag_s) FILTER (lag_s IS NOT NULL) AS sorted
    FROM lags
    GROUP BY reading_date
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_lag_s,
       sorted[(95 * len(sorted) + 99) // 100] AS p95_lag_s, sorted[-1] AS max_lag_s
FROM days
