SELECT bike_id, (DATE '2024-05-06' - partition_date)::INTEGER AS days_unused,
       start_time AS last_start_time, duration_minutes AS last_duration_minutes,
       end_station_id AS last_station_id, count(*) OVER (PARTITION BY bike_id) AS row_count
FROM loaded_trips
WHERE bike_id IS NOT NULL AND partition_date < DATE '2024-05-06'
QUALIFY days_unused >= 14 AND row_number() OVER (
    PARTITION BY bike_id
    ORDER BY start_time DESC, duration_minutes DESC NULLS LAST, end_station_id DESC NULLS LAST
) = 1
