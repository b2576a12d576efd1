"""Structured Streaming jobs that incrementally update tables from sales and stock counts."""
