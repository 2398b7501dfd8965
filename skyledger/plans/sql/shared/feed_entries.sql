-- One row per element of a date key's list.
SELECT * EXCLUDE (entries), (generate_subscripts(entries, 1) - 1)::INT AS entry_no,
       unnest(entries) AS entry
FROM {{shared/feed_days}}
