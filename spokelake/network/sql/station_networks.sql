WITH RECURSIVE links AS (
    SELECT start_station_id AS station_id, end_station_id AS other_id FROM loaded_trips
    UNION
    SELECT end_station_id, start_station_id FROM loaded_trips
),
reached AS (
    SELECT station_id, station_id AS origin_id
    FROM links
    WHERE station_id IS NOT NULL
    GROUP BY station_id
    HAVING NOT coalesce(min(other_id) < station_id, false)
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (station_id) WHERE other_id > origin_id
)
SELECT station_id, min(origin_id) AS network_id,
       count(*) OVER (PARTITION BY min(origin_id)) AS network_size
FROM reached
GROUP BY station_id
