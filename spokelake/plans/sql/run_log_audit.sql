WITH due AS (
    SELECT midnight::DATE AS run_date
    FROM range(DATE '2023-12-13', DATE '2024-05-07', INTERVAL 1 DAY) AS t(midnight)
),
last_loads AS (
    SELECT run_date, attempt_id, outcome, count(*) OVER (PARTITION BY run_date) AS attempts
    FROM load_runs
    WHERE task_name = 'load'
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY run_date)
)
SELECT due.run_date, coalesce(attempts, 0) AS load_attempts,
       (SELECT count(*) FROM loaded_trips WHERE partition_date = due.run_date - 1) AS source_rows,
       CASE WHEN attempts IS NULL THEN 'never_run'
            WHEN outcome IS DISTINCT FROM 'success' THEN 'load_unfinished'
            WHEN EXISTS (
                FROM load_runs AS later
                WHERE later.attempt_id > last_loads.attempt_id
                  AND later.task_name = 'register' AND later.outcome = 'success'
            ) THEN 'complete'
            ELSE 'not_published' END AS finding
FROM due LEFT JOIN last_loads ON last_loads.run_date = due.run_date
