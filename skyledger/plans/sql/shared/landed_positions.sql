-- Position responses in the shape of position documents.
SELECT *, doc ->> 'timestamp' AS "timestamp", doc ->> 'message' AS message,
       {latitude: doc ->> '$.iss_position.latitude',
        longitude: doc ->> '$.iss_position.longitude'} AS iss_position
FROM {{shared/stamped}}
WHERE feed = 'position'
