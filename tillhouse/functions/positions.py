"""Row indexes within a Spark partition."""

# The lower 33 bits of monotonically_increasing_id() hold the zero-based row index in the partition.
MAX_ROWS_PER_PARTITION = 2**33
PARTITION_ROW_INDEX_SQL = f"(monotonically_increasing_id() % {MAX_ROWS_PER_PARTITION})"
