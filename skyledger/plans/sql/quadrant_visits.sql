WITH marked AS (
    SELECT *, timestamp_unix - lag(timestamp_unix) OVER track <= 600
              AND quadrant IS NOT DISTINCT FROM lag(quadrant) OVER track AS goes_on
    FROM stored_positions
    WINDOW track AS (ORDER BY timestamp_unix)
), visits AS (
    SELECT min(timestamp_unix) AS start_unix, max(timestamp_unix) AS end_unix, quadrant,
           end_unix - start_unix AS duration_s, count(*) AS readings
    FROM (SELECT *, sum(if(goes_on, 0, 1)) OVER (ORDER BY timestamp_unix) AS visit_no FROM marked)
    GROUP BY visit_no, quadrant
)
SELECT *, if(lead(start_unix) OVER stays - end_unix <= 600, lead(quadrant) OVER stays, NULL)
              AS next_quadrant
FROM visits
WINDOW stays AS (ORDER BY start_unix)
