WITH starts AS (
    SELECT bike_id, start_time, min(start_station_id) AS station_id
    FROM loaded_trips
    WHERE bike_id IS NOT NULL AND start_station_id IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT trip.trip_id, trip.bike_id, trip.start_time, later.station_id,
           later.start_time AS later_time,
           later.start_time <= trip.start_time + INTERVAL 24 HOUR AS is_soon
    FROM (FROM loaded_trips WHERE end_station_id IS NULL) AS trip
    ASOF LEFT JOIN starts AS later
        ON trip.bike_id = later.bike_id AND trip.start_time < later.start_time
)
SELECT trip_id, bike_id, start_time,
       CASE WHEN is_soon THEN station_id END AS inferred_station_id,
       CASE WHEN is_soon THEN later_time END AS next_start_time
FROM followed
