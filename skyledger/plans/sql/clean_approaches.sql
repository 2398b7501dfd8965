SELECT object_id, name, reference_date, approach_time, diameter_km, velocity_kms, distance_km,
       is_hazardous, magnitude, ingestion_ts, source
FROM {{shared/entries_as_staged}}
QUALIFY row_number() OVER (PARTITION BY object_id, reference_date ORDER BY line_no) = 1
