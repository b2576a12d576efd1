"""Load, validate and query a sales and inventory star schema with Spark."""
