"""Column expressions using Spark's built-in functions. None depends on the session time zone."""
