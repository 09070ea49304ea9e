WITH limits AS (
    SELECT start_station_id,
           list_sort(list(duration_minutes))[(95 * count(*) + 99) // 100] AS limit_minutes
    FROM loaded_trips
    WHERE duration_minutes IS NOT NULL
    GROUP BY start_station_id
    HAVING count(*) >= 20
)
SELECT delivery_id, trip_id, start_station_id, duration_minutes, limit_minutes
FROM typed_feed JOIN limits USING (start_station_id)
WHERE duration_minutes > limit_minutes
