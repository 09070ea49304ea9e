SELECT partition_date, start_station_id, start_station_name, count(trip_id) AS trip_count,
       count(duration_minutes) AS duration_count, sum(duration_minutes)::BIGINT AS total_minutes
FROM (
    FROM loaded_trips WHERE partition_date BETWEEN DATE '2024-04-30' AND DATE '2024-05-02'
    UNION ALL
    FROM loaded_prior WHERE partition_date NOT BETWEEN DATE '2024-04-30' AND DATE '2024-05-02'
)
GROUP BY ALL
