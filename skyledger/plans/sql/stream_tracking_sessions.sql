WITH seconds AS (
    SELECT timestamp_unix, count(*) AS documents,
           timestamp_unix - lag(timestamp_unix) OVER (ORDER BY timestamp_unix) AS gap_s
    FROM {{shared/readings}}
    GROUP BY timestamp_unix
)
SELECT min(timestamp_unix) AS start_unix, max(timestamp_unix) AS end_unix,
       sum(documents)::BIGINT AS documents
FROM (SELECT *, sum(if(gap_s <= 600, 0, 1)) OVER (ORDER BY timestamp_unix) AS session_no FROM seconds)
GROUP BY session_no
