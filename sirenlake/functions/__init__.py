"""Column expressions based on Spark's built-in functions. Columns are passed by name."""
