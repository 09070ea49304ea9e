SELECT start_station_id, start_station_name, count(trip_id) AS trip_start_count
FROM loaded_trips
GROUP BY ALL
ORDER BY trip_start_count DESC, start_station_id NULLS FIRST, start_station_name NULLS FIRST
LIMIT 5
