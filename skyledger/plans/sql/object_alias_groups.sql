WITH RECURSIVE aliases AS (
    SELECT object_id, name FROM stored_approaches
    UNION
    SELECT object_id, name FROM staged_approaches WHERE object_id IS NOT NULL
), links AS (
    SELECT a.object_id AS one, b.object_id AS other
    FROM aliases a JOIN aliases b USING (name)
    WHERE trim(name, ' ') <> ''
), reached AS (
    SELECT object_id, object_id AS alias_id FROM aliases
    UNION
    SELECT object_id, other FROM reached JOIN links ON one = alias_id
)
SELECT object_id, min(alias_id) AS group_id, count(*) AS group_size FROM reached GROUP BY object_id
