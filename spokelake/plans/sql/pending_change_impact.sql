WITH latest AS (
    SELECT * FROM typed_changes
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY changed_at DESC, change_id DESC) = 1
),
fates AS (
    SELECT 'kept' AS fate, * FROM loaded_trips ANTI JOIN latest USING (trip_id)
    UNION ALL BY NAME
    SELECT 'removed' AS fate, * FROM loaded_trips SEMI JOIN latest USING (trip_id)
    UNION ALL BY NAME
    SELECT 'added' AS fate, * FROM latest WHERE change_type <> 'delete' AND start_time IS NOT NULL
)
SELECT partition_date AS date,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'added') AS added_rows,
       count(trip_id) FILTER (fate <> 'added') AS trips_before,
       count(trip_id) FILTER (fate <> 'removed') AS trips_after,
       avg(duration_minutes) FILTER (fate <> 'added') AS average_duration_before,
       avg(duration_minutes) FILTER (fate <> 'removed') AS average_duration_after
FROM fates
GROUP BY partition_date
HAVING bool_or(fate <> 'kept')
