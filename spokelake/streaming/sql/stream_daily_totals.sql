SELECT partition_date AS date, count(trip_id) AS trip_count,
       avg(duration_minutes) AS average_duration
FROM typed_feed
WHERE start_time IS NOT NULL
GROUP BY ALL
