WITH latest AS (
    SELECT * FROM typed_changes
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM loaded_trips ANTI JOIN latest USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, change_type, raw_trip_id, raw_bike_id, raw_end_station_id)
FROM latest
WHERE change_type <> 'delete' AND start_time IS NOT NULL
