SELECT partition_date AS date, count(trip_id) AS trip_count FROM loaded_trips GROUP BY ALL
