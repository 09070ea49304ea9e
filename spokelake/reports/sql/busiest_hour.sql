SELECT *, 1 AS ranking
FROM (
    SELECT partition_hour AS hour_of_the_day, count(trip_id) AS total_trip_start_count
    FROM loaded_trips
    GROUP BY ALL
)
QUALIFY total_trip_start_count = max(total_trip_start_count) OVER ()
