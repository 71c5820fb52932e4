WITH successes AS (
    SELECT *,
           lag(watermark_value IGNORE NULLS)
               OVER (PARTITION BY table_name ORDER BY run_started_at, id) AS previous
    FROM run_log
    WHERE status = 'success'
)
SELECT id AS run_id, table_name, 'bad_status' AS kind
FROM run_log WHERE status IS NULL OR status NOT IN ('running', 'success', 'failed')
UNION ALL
SELECT id, table_name, 'bad_finish'
FROM run_log
WHERE status IN ('success', 'failed') AND coalesce(run_finished_at < run_started_at, true)
UNION ALL
SELECT id, table_name, 'over_limit'
FROM run_log WHERE run_finished_at > run_started_at + INTERVAL 3 HOUR
UNION ALL
SELECT id, table_name, 'stuck'
FROM run_log
WHERE status = 'running'
  AND run_started_at + INTERVAL 3 HOUR < (SELECT max(run_started_at) FROM run_log)
UNION ALL
SELECT id, table_name, 'watermark_lost'
FROM successes WHERE previous IS NOT NULL AND watermark_value IS NULL
UNION ALL
SELECT id, table_name, 'watermark_fell'
FROM successes WHERE watermark_value < previous
