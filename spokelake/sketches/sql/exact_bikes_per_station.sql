SELECT start_station_id, date_trunc('month', start_time)::DATE AS month_start,
       count(*) AS ride_count, count(DISTINCT bike_id) AS bike_count
FROM loaded_trips
WHERE start_station_id IS NOT NULL AND bike_id IS NOT NULL
GROUP BY ALL
ORDER BY ALL
