SELECT trip_id + 1 AS first_missing_id, next_id - 1 AS last_missing_id,
       next_id - trip_id - 1 AS missing_count
FROM (
    SELECT trip_id, lead(trip_id) OVER (ORDER BY trip_id) AS next_id
    FROM typed_trips
    WHERE trip_id IS NOT NULL
)
WHERE next_id > trip_id + 1
