SELECT month, measured, sorted[(measured + 99) // 100] AS p01,
       sorted[(25 * measured + 99) // 100] AS p25, sorted[(50 * measured + 99) // 100] AS p50,
       sorted[(75 * measured + 99) // 100] AS p75, sorted[(99 * measured + 99) // 100] AS p99
FROM (
    SELECT strftime(reference_date, '%Y-%m') AS month, count(distance_km) AS measured,
           list(lunar_distances ORDER BY distance_km) FILTER (distance_km IS NOT NULL) AS sorted
    FROM {{km_to_lunar_distances}}
    GROUP BY month
)
