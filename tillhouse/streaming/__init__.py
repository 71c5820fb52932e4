"""Streaming ingestion of CSV files from a landing zone, with exactly-once semantics."""
