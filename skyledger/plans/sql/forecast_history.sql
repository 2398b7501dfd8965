WITH per_batch AS (
    SELECT *
    FROM {{shared/forecasts}}
    QUALIFY row_number() OVER (PARTITION BY object_id, reference_date, batch_id ORDER BY line_no) = 1
), opened AS (
    SELECT *
    FROM per_batch
    WINDOW batches AS (PARTITION BY object_id, reference_date ORDER BY batch_id)
    QUALIFY distance_km IS DISTINCT FROM lag(distance_km) OVER batches
         OR velocity_kms IS DISTINCT FROM lag(velocity_kms) OVER batches
)
SELECT object_id, reference_date, (row_number() OVER versions)::INT AS version_no,
       distance_km, velocity_kms, batch_id AS valid_from_batch,
       lead(batch_id) OVER versions AS valid_to_batch, valid_to_batch IS NULL AS is_current
FROM opened
WINDOW versions AS (PARTITION BY object_id, reference_date ORDER BY batch_id)
