WITH runs AS (
    SELECT *,
           CASE WHEN status = 'success' AND run_finished_at >= run_started_at
                THEN (epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6
           END AS duration
    FROM run_log
)
SELECT table_name,
       CAST(date_trunc('month', run_started_at) AS DATE) AS month_start,
       count(*) AS run_count,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'failed') AS failures,
       run_count - successes - failures AS "others",
       CAST(coalesce(sum(rows_loaded) FILTER (status = 'success'), 0) AS BIGINT) AS rows_loaded,
       avg(duration) AS mean_seconds,
       list_sort(list(duration), 'ASC', 'NULLS LAST')[(95 * count(duration) + 99) // 100]
           AS p95_seconds,
       max(duration) AS max_seconds,
       last(status ORDER BY run_started_at, id) AS last_status
FROM runs
GROUP BY table_name, month_start
