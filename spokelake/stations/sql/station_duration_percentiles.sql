SELECT start_station_id, n AS duration_count,
       sorted[(50 * n + 99) // 100] AS p50_minutes,
       sorted[(90 * n + 99) // 100] AS p90_minutes,
       sorted[(99 * n + 99) // 100] AS p99_minutes
FROM (
    SELECT start_station_id, count(*) AS n, list_sort(list(duration_minutes)) AS sorted
    FROM loaded_trips
    WHERE duration_minutes IS NOT NULL
    GROUP BY ALL
)
