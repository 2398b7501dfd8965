-- Successful responses with the stamps and the name under which they land.
SELECT *,
       strftime(fetched_at, '%Y%m%d_%H%M%S') AS batch_stamp,
       replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS _ingestion_ts,
       if(feed = 'position', 'open_notify_iss', 'nasa_neows') AS _source,
       printf('%s_raw_%s_%020d.json', if(feed = 'position', 'iss', 'neo'),
              strftime(fetched_at, '%Y%m%d_%H%M%S_%f'), response_id) AS file_name
FROM {{shared/responses}}
WHERE succeeded
