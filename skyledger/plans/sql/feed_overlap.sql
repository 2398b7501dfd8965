WITH listed AS (
    SELECT DISTINCT file_name, object_id, reference_date
    FROM {{flatten_approaches}}
    WHERE object_id IS NOT NULL AND reference_date IS NOT NULL
), placed AS (
    SELECT *, min(file_name) OVER same_key AS first_file, count(*) OVER same_key AS feeds
    FROM listed
    WINDOW same_key AS (PARTITION BY object_id, reference_date)
)
SELECT file_name, count(object_id) AS listed_keys, count(*) FILTER (first_file = file_name) AS new_keys,
       count(*) FILTER (first_file < file_name) AS repeated_keys, count(*) FILTER (feeds = 1) AS sole_keys
FROM approach_feeds LEFT JOIN placed USING (file_name)
GROUP BY file_name
