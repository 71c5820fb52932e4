WITH typed AS (
    SELECT source_table, column_name, weight, cell(content) AS kept,
           regexp_matches(column_name, '_(timestamp|at|date)$') AS is_time
    FROM source_cells
    WHERE is_time OR regexp_matches(column_name, '^price$|_(value|g|cm)$')
), judged AS (
    SELECT *,
           if(is_time, readable_time(kept) IS NOT NULL, readable_number(kept) IS NOT NULL) AS readable,
           count(*) OVER (PARTITION BY source_table, column_name, kept) AS copies
    FROM typed
)
SELECT source_table,
       column_name,
       CAST(sum(weight) - count(kept) AS BIGINT) AS missing_cells,
       count(kept) FILTER (readable) AS readable_cells,
       count(kept) FILTER (NOT readable) AS unreadable_cells,
       first(kept ORDER BY copies DESC, kept) FILTER (kept IS NOT NULL AND NOT readable)
           AS top_unreadable
FROM judged
GROUP BY source_table, column_name
