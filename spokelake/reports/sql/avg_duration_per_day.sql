SELECT partition_date AS date, avg(duration_minutes) AS trip_trip_duration_minutes
FROM loaded_trips
GROUP BY ALL
