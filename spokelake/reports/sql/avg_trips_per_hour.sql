SELECT partition_hour AS hour_of_the_day, avg(trips_that_day) AS average_trip_count
FROM (
    SELECT partition_date, partition_hour, count(trip_id) AS trips_that_day
    FROM loaded_trips
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY ALL
