SELECT feed, run_at::DATE AS run_date, count(DISTINCT run_at) AS runs, count(*) AS attempts,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(DISTINCT run_at) FILTER (succeeded AND attempt = 1) AS first_try,
       count(DISTINCT run_at) FILTER (succeeded) - first_try AS recovered,
       runs - first_try - recovered AS failed
FROM {{shared/responses}}
GROUP BY feed, run_date
