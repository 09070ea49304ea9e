SELECT partition_date AS date, list_sort(list(duration_minutes)) AS durations
FROM loaded_trips
WHERE duration_minutes IS NOT NULL
GROUP BY ALL
ORDER BY ALL
