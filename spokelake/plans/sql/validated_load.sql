SELECT partition_date AS start_date,
       CASE WHEN start_time IS NULL THEN 'no_start_time'
            WHEN start_time < TIMESTAMP '2023-12-12' THEN 'before_first_day'
            WHEN trip_id IS NULL THEN 'bad_trip_id'
            WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'no_station'
            WHEN duration_minutes BETWEEN 1 AND 1440 THEN 'accepted'
            ELSE 'bad_duration' END AS verdict,
       count(*) AS row_count
FROM typed_trips
GROUP BY ALL
