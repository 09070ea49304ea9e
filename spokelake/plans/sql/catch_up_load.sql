SELECT partition_date, partition_hour, count(*) AS row_count, count(trip_id) AS trip_count,
       sum(duration_minutes)::BIGINT AS total_minutes
FROM (
    SELECT * FROM loaded_prior
    UNION ALL
    SELECT * FROM loaded_trips
    WHERE partition_date BETWEEN DATE '2023-12-12' AND DATE '2024-05-05'
      AND partition_date NOT IN (SELECT partition_date FROM loaded_prior)
)
GROUP BY ALL
