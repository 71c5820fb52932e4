"""Warehouse jobs: the transformations that build each table and the loads for each layer."""
