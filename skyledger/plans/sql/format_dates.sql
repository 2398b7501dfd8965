SELECT response_id, fetched_at, strftime(fetched_at, '%Y-%m-%d') AS day,
       strftime(fetched_at, '%Y-%m') AS month, strftime(fetched_at, '%Y%m%d_%H%M%S') AS batch_stamp
FROM {{shared/responses}}
