SELECT period_kind, date_trunc(period_kind, start_time)::DATE AS period_start,
       count(*) AS ride_count, count(DISTINCT (start_station_id, end_station_id)) AS route_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM loaded_trips)
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
ORDER BY ALL
