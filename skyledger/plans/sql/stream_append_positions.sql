WITH staged_positions AS {{shared/documents_as_staged}}
SELECT * FROM {{load_positions}}
