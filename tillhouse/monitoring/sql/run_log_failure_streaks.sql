WITH outcomes AS (
    SELECT *,
           row_number() OVER in_order AS place,
           place - row_number() OVER (PARTITION BY table_name, status ORDER BY run_started_at, id)
               AS island,
           lead(run_finished_at) OVER in_order AS next_finish
    FROM run_log
    WHERE status IN ('success', 'failed')
    WINDOW in_order AS (PARTITION BY table_name ORDER BY run_started_at, id)
)
SELECT table_name,
       first(id ORDER BY place) AS first_run_id,
       min(run_started_at) AS started_at,
       count(*) AS failures,
       last(error_message ORDER BY place) AS last_error,
       count(*) >= 3 AS retries_exhausted,
       last(next_finish ORDER BY place) AS recovered_at
FROM outcomes
WHERE status = 'failed'
GROUP BY table_name, island
