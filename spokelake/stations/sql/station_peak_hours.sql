SELECT *, trip_count / sum(trip_count) OVER station_days AS peak_share
FROM (
    SELECT start_station_id,
           CASE WHEN isodow(start_time) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
           partition_hour AS hour_of_the_day, count(*) AS trip_count
    FROM loaded_trips
    WHERE start_station_id IS NOT NULL AND trip_id IS NOT NULL
    GROUP BY ALL
)
WINDOW station_days AS (PARTITION BY start_station_id, day_type)
QUALIFY trip_count = max(trip_count) OVER station_days
