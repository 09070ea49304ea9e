SELECT * EXCLUDE (partition_date, partition_hour),
       CASE WHEN trip_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY trip_id) END AS copies
FROM loaded_trips
QUALIFY trip_id IS NULL OR row_number() OVER (
    PARTITION BY trip_id
    ORDER BY start_time DESC, duration_minutes DESC NULLS LAST, subscriber_type NULLS LAST,
             bike_id NULLS LAST, bike_type NULLS LAST, start_station_id NULLS LAST,
             start_station_name NULLS LAST, end_station_id NULLS LAST, end_station_name NULLS LAST
) = 1
