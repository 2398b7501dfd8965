SELECT response_id, feed,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN feed = 'position' AND json_type(doc, '$.iss_position') = 'OBJECT' THEN 'ok'
            WHEN feed = 'approach' AND json_type(doc, '$.near_earth_objects') = 'OBJECT' THEN 'ok'
            ELSE 'no_data' END AS outcome
FROM {{shared/responses}}
