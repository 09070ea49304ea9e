SELECT from_station_id, to_station_id, count(*) AS move_count, count(DISTINCT bike_id) AS bike_count
FROM (
    SELECT bike_id, min(start_station_id) AS to_station_id,
           lag(min(end_station_id)) OVER (PARTITION BY bike_id ORDER BY start_time)
               AS from_station_id
    FROM loaded_trips
    WHERE bike_id IS NOT NULL
    GROUP BY bike_id, start_time
)
WHERE from_station_id <> to_station_id
GROUP BY ALL
