"""Readers that ingest files and databases as raw strings, without applying business rules."""
