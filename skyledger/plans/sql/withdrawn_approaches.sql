WITH listed AS (
    SELECT DISTINCT file_name, object_id, reference_date
    FROM {{flatten_approaches}}
    WHERE object_id IS NOT NULL AND reference_date IS NOT NULL
)
SELECT object_id, reference_date, count(*) AS listings, min(file_name) AS first_file,
       max(file_name) AS last_file, min(from_newest) - 1 AS later_feeds
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY reference_date ORDER BY file_name DESC) AS from_newest
    FROM listed
)
GROUP BY object_id, reference_date
HAVING later_feeds > 0
