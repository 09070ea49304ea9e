SELECT * EXCLUDE (received_at, raw_trip_id, raw_bike_id, raw_end_station_id)
FROM typed_feed
WHERE start_time IS NOT NULL
