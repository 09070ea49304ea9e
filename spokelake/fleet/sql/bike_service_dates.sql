WITH daily AS (
    SELECT bike_id, partition_date AS due_date,
           (sum(sum(duration_minutes)) OVER (PARTITION BY bike_id ORDER BY partition_date))::BIGINT
               AS lifetime_minutes
    FROM rides
    WHERE bike_id IS NOT NULL
    GROUP BY bike_id, partition_date
)
SELECT *, lifetime_minutes // 1000 AS services_due
FROM daily
WHERE lifetime_minutes >= 1000
QUALIFY due_date = min(due_date) OVER (PARTITION BY bike_id, lifetime_minutes // 1000)
