WITH active AS (
    SELECT start_station_id AS station_id, partition_date AS date
    FROM loaded_trips
    WHERE start_station_id IS NOT NULL
      AND partition_date BETWEEN DATE '2023-12-12' AND DATE '2024-05-05'
),
idle AS (
    SELECT station_id, unnest(range(min(date), DATE '2024-05-06', INTERVAL 1 DAY))::DATE AS date
    FROM active
    GROUP BY station_id
    EXCEPT
    FROM active
)
SELECT station_id, min(date) AS first_idle_date, max(date) AS last_idle_date,
       count(*)::INTEGER AS idle_days, max(date) = DATE '2024-05-05' AS still_idle
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY station_id ORDER BY date))::INTEGER AS run
    FROM idle
)
GROUP BY station_id, run
HAVING count(*) >= 7
