"""Warehouse storage: Parquet tables with atomic commits, and the run log."""
