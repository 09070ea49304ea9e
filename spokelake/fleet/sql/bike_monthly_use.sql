SELECT *,
       (sum(riding_minutes) OVER (PARTITION BY bike_id ORDER BY month_start))::BIGINT
           AS lifetime_minutes
FROM (
    SELECT bike_id, date_trunc('month', start_time)::DATE AS month_start, count(*) AS ride_count,
           count(DISTINCT partition_date) AS active_days,
           count(DISTINCT start_station_id) AS station_count,
           sum(duration_minutes)::BIGINT AS riding_minutes
    FROM rides
    WHERE bike_id IS NOT NULL
    GROUP BY ALL
)
