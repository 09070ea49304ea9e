WITH station_days AS (
    SELECT start_station_id,
           unnest(range(DATE '2023-12-12', DATE '2024-05-06', INTERVAL 1 DAY))::DATE
               AS partition_date
    FROM (SELECT DISTINCT start_station_id FROM loaded_trips WHERE start_station_id IS NOT NULL)
),
counts AS (
    SELECT start_station_id, partition_date AS date, count(start_time) AS start_count
    FROM station_days LEFT JOIN loaded_trips USING (start_station_id, partition_date)
    GROUP BY ALL
),
compared AS (
    SELECT *,
           avg(start_count) OVER (
               PARTITION BY start_station_id, isodow(date) ORDER BY date
               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS expected_count
    FROM counts
)
SELECT *, CASE WHEN start_count > expected_count THEN 'high' ELSE 'low' END AS direction
FROM compared
WHERE date >= DATE '2024-01-09' AND pow(start_count - expected_count, 2) > 9 * (expected_count + 1)
