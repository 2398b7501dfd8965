SELECT timestamp_unix, count(*) AS documents, count(DISTINCT place) AS variants,
       min(file_name) AS first_file, count(*) FILTER (place <> first_place) AS disagreeing
FROM (
    SELECT *, [latitude + 0, longitude + 0] AS place,
           first(place) OVER (PARTITION BY timestamp_unix ORDER BY file_name) AS first_place
    FROM {{shared/readings}}
)
GROUP BY timestamp_unix
HAVING variants > 1
