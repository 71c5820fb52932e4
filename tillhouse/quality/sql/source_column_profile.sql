SELECT source_table,
       column_name,
       CAST(sum(weight) AS BIGINT) AS total_rows,
       total_rows - count(content) AS null_cells,
       count(content) - count(kept) AS marker_cells,
       count(DISTINCT kept) AS distinct_values,
       count(*) FILTER (unpadded(kept) <> kept) AS padded_cells,
       CAST(min(length(kept)) AS INTEGER) AS min_length,
       CAST(max(length(kept)) AS INTEGER) AS max_length
FROM (SELECT *, cell(content) AS kept FROM source_cells)
GROUP BY source_table, column_name
