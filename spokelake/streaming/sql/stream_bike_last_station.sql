SELECT bike_id, end_station_id AS station_id, end_station_name AS station_name,
       start_time AS last_start_time, delivery_id
FROM typed_feed
WHERE start_time IS NOT NULL AND bike_id IS NOT NULL AND end_station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY start_time DESC, delivery_id DESC) = 1
