SELECT object_id, reference_date, approach_unix, count(*) OVER nearby - 1 AS neighbours,
       (sum(if(is_hazardous = 1, 1, 0)) OVER nearby - if(is_hazardous = 1, 1, 0))::BIGINT
           AS hazardous_neighbours
FROM {{shared/timed_approaches}}
WHERE approach_unix IS NOT NULL
WINDOW nearby AS (ORDER BY approach_unix RANGE BETWEEN 3600 PRECEDING AND 3600 FOLLOWING)
