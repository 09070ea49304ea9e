WITH single AS (
    SELECT *,
           CASE WHEN trip_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY trip_id) END AS copies
    FROM loaded_trips
    QUALIFY trip_id IS NULL OR row_number() OVER (
        PARTITION BY trip_id
        ORDER BY start_time DESC, duration_minutes DESC NULLS LAST, subscriber_type, bike_id,
                 bike_type, start_station_id, start_station_name, end_station_id, end_station_name
    ) = 1
), sightings AS (
    SELECT start_time, trim(start_station_name, ' ') AS name, start_station_id AS id
    FROM loaded_trips
    UNION ALL
    SELECT start_time, trim(end_station_name, ' '), end_station_id FROM loaded_trips
), names AS (
    SELECT date_trunc('month', start_time) AS month, name, id
    FROM sightings WHERE name <> '' AND id IS NOT NULL
    GROUP BY month, name, id
    QUALIFY count(*) * 10 >= 9 * sum(count(*)) OVER (PARTITION BY month, name)
), clues AS (
    SELECT *,
           (SELECT id FROM names WHERE month = date_trunc('month', trip.start_time)
                                   AND name = trim(trip.start_station_name, ' ')) AS named_start,
           (SELECT id FROM names WHERE month = date_trunc('month', trip.start_time)
                                   AND name = trim(trip.end_station_name, ' ')) AS named_end,
           (SELECT first(next.start_station_id ORDER BY next.start_time, next.start_station_id)
            FROM loaded_trips AS next
            WHERE next.bike_id = trip.bike_id AND next.start_station_id IS NOT NULL
              AND next.start_time > trip.start_time
              AND next.start_time <= trip.start_time + INTERVAL 24 HOURS) AS next_start
    FROM single AS trip
)
SELECT trip_id, subscriber_type, bike_id, bike_type, start_time,
       coalesce(start_station_id, named_start) AS start_station_id, start_station_name,
       coalesce(end_station_id, named_end, next_start) AS end_station_id, end_station_name,
       duration_minutes, copies,
       CASE WHEN start_station_id IS NOT NULL THEN 'recorded'
            WHEN named_start IS NOT NULL THEN 'name' END AS start_id_source,
       CASE WHEN end_station_id IS NOT NULL THEN 'recorded'
            WHEN named_end IS NOT NULL THEN 'name'
            WHEN next_start IS NOT NULL THEN 'next_start' END AS end_id_source,
       partition_date, partition_hour
FROM clues
