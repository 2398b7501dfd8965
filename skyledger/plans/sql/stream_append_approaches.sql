WITH staged_approaches AS {{shared/entries_as_staged}}
SELECT * FROM {{load_approaches}}
