SELECT feed, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{shared/responses}}, json_each(doc) AS member
WHERE succeeded
GROUP BY ALL
