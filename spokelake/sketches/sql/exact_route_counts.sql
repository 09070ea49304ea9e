SELECT start_station_id, end_station_id, count(*) AS trip_count
FROM loaded_trips
WHERE trip_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
