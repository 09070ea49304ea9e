SELECT *, 1 AS ranking
FROM (
    SELECT start_station_id, start_station_name, avg(duration_minutes) AS average_trip_duration
    FROM loaded_trips
    GROUP BY ALL
)
QUALIFY average_trip_duration IS NOT DISTINCT FROM max(average_trip_duration) OVER ()
