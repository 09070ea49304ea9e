SELECT trip_id, bike_id, start_time, start_station_id, end_station_id, duration_minutes,
       metres / 1000 AS km, km * 60 / (duration_minutes + 1.0) AS least_kmh
FROM loaded_trips
JOIN station_distances ON station_id = start_station_id AND neighbour_id = end_station_id
WHERE duration_minutes >= 0 AND least_kmh > 45
