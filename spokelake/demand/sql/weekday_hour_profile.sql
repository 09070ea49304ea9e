SELECT isodow(hour_start)::INTEGER AS weekday, hour(hour_start)::INTEGER AS hour_of_the_day,
       count(trip_id) AS trip_count, count(DISTINCT hour_start) AS day_count,
       count(trip_id) / count(DISTINCT hour_start) AS average_trip_count
FROM range(TIMESTAMP '2023-12-12', TIMESTAMP '2024-05-06', INTERVAL 1 HOUR) AS t(hour_start)
LEFT JOIN loaded_trips ON date_trunc('hour', start_time) = hour_start
GROUP BY ALL
