SELECT *
FROM {{flatten_approaches}}
WHERE object_id IS NOT NULL AND distance_text IS NOT NULL AND velocity_text IS NOT NULL
