WITH ends AS (
    SELECT trip_id, start_time, partition_date, unnest(['start', 'end']) AS trip_end,
           unnest([trim(start_station_name, ' '), trim(end_station_name, ' ')]) AS station_name,
           unnest([start_station_id, end_station_id]) AS station_id
    FROM loaded_trips
),
bearers AS (
    SELECT date_trunc('month', partition_date) AS month_start, station_name, station_id
    FROM ends
    WHERE station_id IS NOT NULL AND station_name <> ''
    GROUP BY 1, 2, 3
    QUALIFY 10 * count(*) >= 9 * sum(count(*)) OVER (PARTITION BY month_start, station_name)
)
SELECT trip_id, start_time, trip_end, nullif(ends.station_name, '') AS station_name,
       bearers.station_id AS recovered_station_id
FROM ends
LEFT JOIN bearers
    ON bearers.station_name = ends.station_name
    AND month_start = date_trunc('month', partition_date)
WHERE ends.station_id IS NULL
