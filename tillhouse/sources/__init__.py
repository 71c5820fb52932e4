"""Readers for the warehouse's data sources: CSV files, Parquet extracts and the calendar."""
