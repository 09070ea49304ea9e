WITH balances AS (
    SELECT *, sum(step) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) AS balance
    FROM (
        SELECT start_station_id AS station_id, start_time AS instant, -1 AS step FROM rides
        UNION ALL
        SELECT end_station_id, end_time, 1 FROM rides
    )
    WHERE station_id IS NOT NULL
)
SELECT station_id, instant::DATE AS date, greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed, sum(step)::BIGINT AS net_change
FROM balances
GROUP BY ALL
