SELECT *,
       max(start_time + to_minutes(duration_minutes)) OVER (
           PARTITION BY bike_id ORDER BY start_time
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS busy_until
FROM (
    SELECT DISTINCT bike_id, start_time, duration_minutes
    FROM loaded_trips
    WHERE bike_id IS NOT NULL AND duration_minutes BETWEEN 1 AND 43200
)
QUALIFY start_time < busy_until
