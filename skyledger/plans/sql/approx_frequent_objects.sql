SELECT object_id, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM staged_approaches
WHERE object_id IS NOT NULL
GROUP BY object_id
QUALIFY rows_estimate * 200 >= total_rows
