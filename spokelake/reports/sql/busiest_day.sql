SELECT *, 1 AS ranking
FROM (
    SELECT partition_date AS date, count(trip_id) AS total_trip_count
    FROM loaded_trips
    GROUP BY ALL
)
QUALIFY total_trip_count = max(total_trip_count) OVER ()
