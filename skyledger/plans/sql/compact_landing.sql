SELECT dataset,
       if(regexp_full_match(file_name[9:16], '\d{8}'), file_name[9:16], 'unknown') AS landing_day,
       count(*) AS documents, sum(records)::BIGINT AS records,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM (
    SELECT 'positions' AS dataset, file_name, 1 AS records FROM position_docs
    UNION ALL
    SELECT 'approaches', file_name, listed FROM {{feed_count_check}}
)
GROUP BY ALL
