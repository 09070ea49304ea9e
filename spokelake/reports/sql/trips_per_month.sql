SELECT year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month,
       count(trip_id) AS total_trip_count
FROM loaded_trips
GROUP BY ALL
ORDER BY ALL
