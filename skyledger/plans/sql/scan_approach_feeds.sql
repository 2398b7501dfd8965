SELECT * FROM {{flatten_approaches}}
