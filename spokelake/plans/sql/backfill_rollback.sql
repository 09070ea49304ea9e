WITH reloaded(stage, partition_date) AS (
    VALUES ('loaded', DATE '2024-04-29'), ('loaded', DATE '2024-05-01'),
           ('loaded', DATE '2024-05-02'), ('loaded', DATE '2024-05-03'),
           ('loaded', DATE '2024-05-04'), ('undone', DATE '2024-04-29')
), earlier AS (
    SELECT *, unnest(['loaded', 'undone']) AS stage FROM loaded_prior
)
SELECT stage, partition_date, partition_hour, count(*) AS row_count, count(trip_id) AS trip_count,
       sum(duration_minutes)::BIGINT AS total_minutes
FROM (
    FROM earlier ANTI JOIN reloaded USING (stage, partition_date)
    UNION ALL BY NAME
    FROM loaded_trips JOIN reloaded USING (partition_date)
)
GROUP BY ALL
