SELECT partition_date, partition_hour, count(*) AS row_count, count(trip_id) AS trip_count,
       sum(duration_minutes)::BIGINT AS total_minutes
FROM typed_trips
GROUP BY ALL
