WITH balances AS (
    SELECT *, sum(step) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant) AS balance
    FROM (
        SELECT start_station_id AS station_id, start_time AS instant, -1 AS step FROM rides
        UNION ALL
        SELECT end_station_id, end_time, 1 FROM rides
    )
    WHERE station_id IS NOT NULL
), needs AS (
    SELECT station_id, (greatest(max(balance), 0) - least(min(balance), 0))::BIGINT AS need
    FROM balances GROUP BY station_id, instant::DATE
), register AS (
    SELECT station_id, true AS is_listed, CASE WHEN dock_count >= 0 THEN dock_count END AS docks
    FROM stations
)
SELECT station_id, is_listed IS NOT NULL AS listed, docks AS dock_count,
       count(need) AS active_days, coalesce(max(need), 0) AS peak_need,
       CASE WHEN docks IS NOT NULL THEN count(*) FILTER (need > docks) END AS days_over_capacity,
       CASE WHEN docks IS NOT NULL THEN greatest(max(need) - docks, 0) END AS docks_short
FROM needs FULL JOIN register USING (station_id)
GROUP BY station_id, is_listed, docks
