SELECT file_name, date_key, reference_date FROM {{shared/feed_days}}
