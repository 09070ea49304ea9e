SELECT station_id, date_trunc('hour', instant) AS hour_start,
       count(*) FILTER (step < 0) AS departures, count(*) FILTER (step > 0) AS arrivals,
       sum(step)::BIGINT AS net_flow
FROM (
    SELECT start_station_id AS station_id, start_time AS instant, -1 AS step FROM rides
    UNION ALL
    SELECT end_station_id, end_time, 1 FROM rides
)
WHERE station_id IS NOT NULL
GROUP BY ALL
