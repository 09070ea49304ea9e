WITH both_reads AS (
    SELECT 'old' AS side, * FROM loaded_prior
    UNION ALL
    SELECT 'new', * FROM loaded_trips
    WHERE partition_date IN (SELECT partition_date FROM loaded_prior)
),
cells AS (
    SELECT trip_id, side, unnest(range(9)) AS place,
           unnest(['subscriber_type', 'bike_id', 'bike_type', 'start_time', 'start_station_id',
                   'start_station_name', 'end_station_id', 'end_station_name', 'duration_minutes'])
               AS name,
           unnest([subscriber_type, bike_id::VARCHAR, bike_type, start_time::VARCHAR,
                   start_station_id::VARCHAR, start_station_name, end_station_id::VARCHAR,
                   end_station_name, duration_minutes::VARCHAR]) AS cell
    FROM both_reads
    WHERE trip_id IS NOT NULL
),
differing AS (
    SELECT trip_id, place, name,
           count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows
    FROM cells
    GROUP BY ALL
    HAVING list_sort(list(DISTINCT cell) FILTER (side = 'old'))
        IS DISTINCT FROM list_sort(list(DISTINCT cell) FILTER (side = 'new'))
)
SELECT trip_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'withdrawn' ELSE 'changed' END
           AS difference,
       CASE WHEN old_rows > 0 AND new_rows > 0 THEN string_agg(name, ',' ORDER BY place) END
           AS changed_columns,
       old_rows, new_rows
FROM differing
GROUP BY trip_id, old_rows, new_rows
