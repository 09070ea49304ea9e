SELECT *,
       sum(row_count) OVER (PARTITION BY trip_kind ORDER BY bin_start)
           / sum(row_count) OVER (PARTITION BY trip_kind) AS cumulative_share
FROM (
    SELECT CASE WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'unknown'
                WHEN start_station_id = end_station_id THEN 'round_trip'
                ELSE 'one_way' END AS trip_kind,
           (CASE WHEN duration_minutes < 0 THEN -5
                 WHEN duration_minutes >= 120 THEN 120
                 ELSE duration_minutes // 5 * 5 END)::INTEGER AS bin_start,
           count(*) AS row_count
    FROM loaded_trips
    WHERE duration_minutes IS NOT NULL
    GROUP BY ALL
)
