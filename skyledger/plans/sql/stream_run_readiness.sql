SELECT run_at, min(fetched_at) FILTER (feed = 'position') AS position_at,
       min(fetched_at) FILTER (feed = 'approach') AS approach_at,
       greatest(position_at, approach_at) AS ready_at
FROM {{shared/responses}}
WHERE succeeded
GROUP BY run_at
HAVING position_at IS NOT NULL AND approach_at IS NOT NULL
