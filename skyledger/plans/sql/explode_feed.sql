SELECT file_name, date_no, date_key, entry_no, entry.id AS object_id FROM {{shared/feed_entries}}
