"""Warehouse monitoring: table contents, the run log and records missed by the watermark."""
