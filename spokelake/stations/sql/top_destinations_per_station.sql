SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id))
           ::INTEGER AS ranking,
       end_station_id, count(*) AS trip_count
FROM loaded_trips
WHERE trip_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
QUALIFY ranking <= 3
