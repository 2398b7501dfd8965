-- Responses with their times in UTC, their parsed body and whether they succeeded.
SELECT * REPLACE (make_timestamp(epoch_us(run_at)) AS run_at,
                  make_timestamp(epoch_us(fetched_at)) AS fetched_at),
       CASE WHEN json_valid(body) THEN body END::JSON AS doc,
       coalesce(http_status < 400 AND json_type(doc) = 'OBJECT', false) AS succeeded
FROM api_responses
