"""Column expressions for cleaning raw feed values, using only built-in Spark functions."""
