"""Storage layer: published Parquet tables, table specs and scratch space."""
