SELECT * FROM stored_approaches
UNION ALL
SELECT * FROM {{unseen_rows}}
