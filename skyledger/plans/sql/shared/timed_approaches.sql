-- Stored approaches with the second of their approach time, if it is written exactly.
SELECT *, CASE WHEN strftime(moment, '%Y-%b-%d %H:%M') = approach_time THEN epoch(moment)::BIGINT END
              AS approach_unix
FROM (SELECT *, try_strptime(approach_time, '%Y-%b-%d %H:%M') AS moment FROM stored_approaches)
