WITH history AS (
    SELECT *,
           concat_ws('|', coalesce(start_station_id::VARCHAR, 'null'),
                     coalesce(start_station_name, 'null')) AS origin,
           concat_ws('|', coalesce(end_station_id::VARCHAR, 'null'),
                     coalesce(end_station_name, 'null')) AS destination
    FROM loaded_trips
    WHERE partition_date BETWEEN DATE '2023-12-12' AND DATE '2024-05-05'
),
by_day AS (
    SELECT partition_date::VARCHAR AS subject, count(trip_id) AS n, avg(duration_minutes) AS mean
    FROM history GROUP BY ALL
),
by_hour AS (
    SELECT partition_hour::VARCHAR AS subject, count(trip_id) AS n,
           count(DISTINCT partition_date) AS day_count
    FROM history GROUP BY ALL
),
by_month AS (
    SELECT year(start_time) || '|' || month(start_time) AS subject, count(trip_id) AS n
    FROM history GROUP BY ALL
),
by_station AS (
    SELECT origin AS subject, start_station_id, start_station_name, count(trip_id) AS n,
           avg(duration_minutes) AS mean
    FROM history GROUP BY ALL
),
by_route AS (
    SELECT origin || '|' || destination AS subject, start_station_name, end_station_name,
           count(trip_id) AS n
    FROM history GROUP BY ALL
)
SELECT 'trips_per_day' AS report, subject, n::DOUBLE AS measure FROM by_day
UNION ALL SELECT 'avg_duration_per_day', subject, mean FROM by_day
UNION ALL SELECT 'busiest_day', subject, n FROM by_day QUALIFY n = max(n) OVER ()
UNION ALL SELECT 'avg_trips_per_hour', subject, n / day_count FROM by_hour
UNION ALL SELECT 'busiest_hour', subject, n FROM by_hour QUALIFY n = max(n) OVER ()
UNION ALL SELECT 'trips_per_month', subject, n FROM by_month
UNION ALL SELECT 'most_common_route', subject, n FROM by_route QUALIFY n = max(n) OVER ()
UNION ALL SELECT 'longest_avg_duration_station', subject, mean FROM by_station
    QUALIFY mean IS NOT DISTINCT FROM max(mean) OVER ()
UNION ALL SELECT 'top_start_stations', subject, n FROM by_station
    QUALIFY row_number() OVER (
        ORDER BY n DESC, start_station_id NULLS FIRST, start_station_name NULLS FIRST
    ) <= 5
