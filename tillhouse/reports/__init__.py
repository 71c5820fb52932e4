"""Sales reports built on the star schema.

Each report has a DataFrame transformation and a `(spark, folder)` entry point that runs it on a
warehouse or a folder of extracts. Revenue is price plus freight, across all order statuses.
"""
