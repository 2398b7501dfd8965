WITH staged_positions AS {{shared/documents_as_staged}},
staged_approaches AS {{shared/entries_as_staged}}
SELECT * FROM {{stream_refresh_report}}
