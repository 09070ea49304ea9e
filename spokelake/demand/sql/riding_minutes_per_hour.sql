SELECT hour_start, count(*) AS active_trips,
       sum(epoch_us(least(end_time, hour_start + INTERVAL 1 HOUR))
           - epoch_us(greatest(start_time, hour_start))) / 60e6 AS riding_minutes
FROM (
    SELECT start_time, end_time,
           unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM rides
)
GROUP BY ALL
