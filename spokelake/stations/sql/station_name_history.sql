WITH daily_names AS (
    SELECT start_station_id AS station_id, partition_date AS valid_from,
           trim(start_station_name, ' ') AS station_name
    FROM loaded_trips
    WHERE start_station_id IS NOT NULL AND trim(start_station_name, ' ') <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY station_id, valid_from ORDER BY count(*) DESC, station_name
    ) = 1
),
renames AS (
    SELECT * FROM daily_names
    QUALIFY station_name
        IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from)
)
SELECT station_id, (row_number() OVER by_day)::INTEGER AS version, station_name, valid_from,
       lead(valid_from) OVER by_day AS valid_to
FROM renames
WINDOW by_day AS (PARTITION BY station_id ORDER BY valid_from)
