WITH daily AS (
    SELECT midnight::DATE AS date, count(trip_id) AS trip_count
    FROM range(DATE '2023-12-12', DATE '2024-05-06', INTERVAL 1 DAY) AS t(midnight)
    LEFT JOIN loaded_trips ON partition_date = midnight::DATE
    GROUP BY ALL
)
SELECT *,
       avg(trip_count) OVER (ORDER BY date ROWS 6 PRECEDING) AS moving_average,
       trip_count - lag(trip_count, 7) OVER (ORDER BY date) AS weekly_change,
       (sum(trip_count) OVER (PARTITION BY date_trunc('month', date) ORDER BY date))::BIGINT
           AS month_to_date
FROM daily
