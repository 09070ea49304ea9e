SELECT *, 1 AS ranking
FROM (
    SELECT start_station_id, start_station_name, end_station_id, end_station_name,
           count(trip_id) AS trip_route_count
    FROM loaded_trips
    GROUP BY ALL
)
QUALIFY trip_route_count = max(trip_route_count) OVER ()
