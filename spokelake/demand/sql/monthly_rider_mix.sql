WITH unified AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start,
           coalesce(nullif(lower(trim(subscriber_type, ' ')), ''), 'unknown') AS subscriber_type,
           coalesce(nullif(lower(trim(bike_type, ' ')), ''), 'unknown') AS bike_type,
           trip_id, duration_minutes,
           count(trip_id) OVER (PARTITION BY date_trunc('month', start_time)) AS month_total
    FROM loaded_trips
)
SELECT month_start, subscriber_type, bike_type, count(trip_id) AS trip_count,
       avg(duration_minutes) AS average_duration,
       count(trip_id) / nullif(max(month_total), 0) AS share_of_month
FROM unified
GROUP BY month_start, CUBE (subscriber_type, bike_type)
