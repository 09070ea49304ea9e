WITH last_attempts AS (
    SELECT * FROM load_runs
    WHERE task_name = 'load'
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY run_date)
),
retried AS (SELECT run_date - 1 FROM last_attempts WHERE outcome IS DISTINCT FROM 'success')
SELECT partition_date, partition_hour, count(*) AS row_count, count(trip_id) AS trip_count,
       sum(duration_minutes)::BIGINT AS total_minutes
FROM (
    SELECT * FROM loaded_trips WHERE partition_date IN (FROM retried)
    UNION ALL
    SELECT * FROM loaded_prior WHERE partition_date NOT IN (FROM retried)
)
GROUP BY ALL
