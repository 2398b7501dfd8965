"""Reports and data quality checks, each a function from DataFrames to a DataFrame."""
