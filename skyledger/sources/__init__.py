"""Readers and writers: web services, landing directories, CSV, Parquet tables and databases."""
