WITH routes AS (
    SELECT start_station_id, end_station_id, count(trip_id) AS trip_count,
           avg(duration_minutes) AS average_duration
    FROM loaded_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT there.*,
       there.trip_count
           / nullif(sum(there.trip_count) OVER (PARTITION BY there.start_station_id), 0)
           AS share_of_starts,
       coalesce(back.trip_count, 0) AS reverse_trip_count
FROM routes AS there
LEFT JOIN routes AS back
    ON back.start_station_id = there.end_station_id AND back.end_station_id = there.start_station_id
