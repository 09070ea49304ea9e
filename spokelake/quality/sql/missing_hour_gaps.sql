SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count
FROM (
    SELECT hour_start, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
    FROM range(TIMESTAMP '2023-12-12', TIMESTAMP '2024-05-06', INTERVAL 1 HOUR) AS t(hour_start)
    WHERE hour_start NOT IN (SELECT date_trunc('hour', start_time) FROM loaded_trips)
)
GROUP BY run
