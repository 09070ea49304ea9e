SELECT trip_id, subscriber_type, bike_id, bike_type, start_time, start_station_id,
       start_station_name, end_station_id, end_station_name, duration_minutes, delivery_id,
       make_timestamp(epoch_us(received_at)) AS received_at,
       partition_date AS ride_date, partition_hour AS ride_hour
FROM (
    FROM loaded_prior WHERE partition_date NOT BETWEEN DATE '2024-05-03' AND DATE '2024-05-12'
    UNION ALL BY NAME
    FROM typed_feed WHERE partition_date BETWEEN DATE '2024-05-03' AND DATE '2024-05-12'
)
