"""Load plans: batch jobs that ingest sources and load, update and publish the warehouse."""
