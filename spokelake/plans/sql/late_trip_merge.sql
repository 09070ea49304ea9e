WITH first_deliveries AS (
    SELECT * FROM typed_feed
    WHERE start_time IS NOT NULL AND trip_id IS NOT NULL
    QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY trip_id)
)
SELECT partition_date, count(*) AS row_count, count(trip_id) AS trip_count,
       sum(duration_minutes)::BIGINT AS total_minutes, count(delivery_id) AS added_rows
FROM (
    SELECT * FROM loaded_trips
    UNION ALL BY NAME
    SELECT * FROM first_deliveries ANTI JOIN loaded_trips USING (trip_id)
)
GROUP BY ALL
