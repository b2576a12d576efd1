"""Pre-load data quality checks, and audits of data that a load dropped, duplicated or misstated."""
