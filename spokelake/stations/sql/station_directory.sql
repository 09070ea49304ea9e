WITH sightings AS (
    SELECT start_station_id AS station_id, trim(start_station_name, ' ') AS name, start_time,
           true AS is_departure
    FROM loaded_trips
    UNION ALL
    SELECT end_station_id, trim(end_station_name, ' '), start_time, false FROM loaded_trips
)
SELECT station_id,
       first(name ORDER BY start_time DESC, name) FILTER (name <> '') AS station_name,
       count(*) FILTER (is_departure) AS departures, count(*) FILTER (NOT is_departure) AS arrivals,
       min(start_time) AS first_seen, max(start_time) AS last_seen
FROM sightings
WHERE station_id IS NOT NULL
GROUP BY station_id
