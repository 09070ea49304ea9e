SELECT start_station_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS start_count
FROM (
    SELECT start_station_id,
           time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM typed_feed
    WHERE start_time IS NOT NULL AND start_station_id IS NOT NULL
)
GROUP BY ALL
