WITH line AS (
    SELECT {a: regr_intercept(log10(diameter_km), magnitude), b: regr_slope(log10(diameter_km), magnitude)}
    FROM stored_approaches
    WHERE diameter_km > 0 AND magnitude BETWEEN 0 AND 40
    HAVING count(DISTINCT magnitude) > 1
), estimated AS (
    SELECT *, if(magnitude BETWEEN 0 AND 40, pow(10, fit.a + fit.b * magnitude), NULL) AS estimate
    FROM (SELECT *, (FROM line) AS fit FROM stored_approaches)
)
SELECT object_id, reference_date, coalesce(diameter_km::DOUBLE, estimate) AS filled_diameter_km,
       CASE WHEN diameter_km IS NOT NULL THEN 'reported' WHEN estimate IS NOT NULL THEN 'estimated'
            ELSE 'unknown' END AS origin
FROM estimated
