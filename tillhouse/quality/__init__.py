"""Quality gates between layers, and audits of source data quality and data loss during loads."""
