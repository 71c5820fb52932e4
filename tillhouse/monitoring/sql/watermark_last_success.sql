SELECT table_name, id AS run_id, run_finished_at, watermark_value,
       watermark_value IS NULL AS full_load
FROM (SELECT DISTINCT table_name FROM run_log)
LEFT JOIN (
    SELECT *
    FROM run_log
    WHERE status = 'success'
    QUALIFY row_number() OVER (
        PARTITION BY table_name ORDER BY run_finished_at DESC NULLS FIRST, id DESC) = 1
) USING (table_name)
