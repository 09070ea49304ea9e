WITH sightings AS (
    SELECT start_station_id AS station_id, start_time FROM loaded_trips
    UNION ALL
    SELECT end_station_id, start_time FROM loaded_trips
), seen AS (
    SELECT station_id, count(*) AS trip_ends, max(start_time) AS last_seen
    FROM sightings WHERE station_id IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT *, (abs(latitude) <= 90 AND abs(longitude) <= 180) IS TRUE AS is_located,
           count(*) OVER (PARTITION BY latitude, longitude) AS at_position
    FROM stations
)
SELECT * FROM (
    SELECT station_id, unnest([
               CASE WHEN is_located IS NULL THEN 'not_listed' END,
               CASE WHEN trip_ends IS NULL THEN 'never_used' END,
               CASE WHEN NOT is_located THEN 'no_position' END,
               CASE WHEN is_located AND at_position > 1 THEN 'shared_position' END,
               CASE WHEN is_located IS NOT NULL AND coalesce(dock_count, 0) < 1 THEN 'no_docks' END
           ]) AS fault,
           coalesce(trip_ends, 0) AS trip_ends, last_seen
    FROM seen FULL JOIN listed USING (station_id)
)
WHERE fault IS NOT NULL
