SELECT raw_trip_id, raw_bike_id, raw_end_station_id, trip_id, bike_id, end_station_id
FROM typed_trips
