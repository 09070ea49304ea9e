WITH fences AS (
    SELECT start_station_id, end_station_id,
           4 * quantile_disc(duration_minutes, 0.75) - 3 * quantile_disc(duration_minutes, 0.25)
               AS upper_fence
    FROM loaded_trips
    GROUP BY ALL
    HAVING count(duration_minutes) >= 10
)
SELECT trip_id, start_time, start_station_id, end_station_id, duration_minutes, upper_fence
FROM loaded_trips JOIN fences USING (start_station_id, end_station_id)
WHERE duration_minutes > upper_fence
