SELECT *, CASE WHEN declared IS NULL THEN 'undeclared' WHEN listed < declared THEN 'short'
               WHEN listed > declared THEN 'over' ELSE 'ok' END AS status
FROM (
    SELECT file_name,
           CASE WHEN regexp_full_match(element_count, '\d{1,9}') THEN element_count::BIGINT END
               AS declared,
           coalesce(sum(len(entries)), 0)::BIGINT AS listed, count(date_key)::INT AS date_keys,
           (count(date_key) - count(reference_date))::INT AS bad_date_keys,
           (count(date_key) FILTER (coalesce(len(entries), 0) = 0))::INT AS empty_dates
    FROM approach_feeds LEFT JOIN {{shared/feed_days}} USING (file_name)
    GROUP BY ALL
)
