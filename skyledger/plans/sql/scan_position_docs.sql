SELECT * FROM {{flatten_positions}}
