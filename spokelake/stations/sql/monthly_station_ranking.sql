WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY trip_count DESC))::INTEGER AS ranking
    FROM (
        SELECT date_trunc('month', start_time)::DATE AS month_start, start_station_id,
               count(trip_id) AS trip_count
        FROM loaded_trips
        WHERE start_station_id IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.*, earlier.ranking AS previous_ranking
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.start_station_id = this.start_station_id
    AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.ranking <= 5
