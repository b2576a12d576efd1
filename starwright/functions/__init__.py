"""Column expressions for parsing and cleaning staged text, using only Spark built-in functions."""
