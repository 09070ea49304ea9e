WITH unpaired AS (
    (FROM loaded_trips EXCEPT ALL FROM loaded_prior)
    UNION ALL
    (FROM loaded_prior EXCEPT ALL FROM loaded_trips)
),
stored AS (
    SELECT partition_date, partition_date IN (SELECT partition_date FROM unpaired) AS reloaded,
           count(*) AS rows_before
    FROM loaded_prior
    GROUP BY partition_date
)
SELECT partition_date, reloaded, rows_before, count(start_time) AS row_count,
       count(trip_id) AS trip_count, sum(duration_minutes)::BIGINT AS total_minutes
FROM stored LEFT JOIN loaded_trips USING (partition_date)
GROUP BY ALL
