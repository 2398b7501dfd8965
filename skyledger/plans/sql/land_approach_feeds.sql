WITH approach_feeds AS {{shared/landed_feeds}}
SELECT response_id, batch_stamp, _ingestion_ts AS ingestion_ts, _source AS source,
       run_at::DATE AS window_start, run_at::DATE + 7 AS window_end,
       count(entry_no) AS entries,
       count(*) FILTER (reference_date - run_at::DATE BETWEEN 0 AND 7) AS entries_in_window
FROM approach_feeds LEFT JOIN {{shared/feed_entries}} USING (file_name)
GROUP BY ALL
