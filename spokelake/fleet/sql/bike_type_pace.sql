WITH one_way AS (
    SELECT date_trunc('month', partition_date)::DATE AS month_start, start_station_id,
           end_station_id, lower(trim(bike_type, ' ')) AS bike_type, duration_minutes
    FROM rides
    WHERE start_station_id <> end_station_id AND trim(bike_type, ' ') <> ''
), shared_routes AS (
    SELECT month_start, start_station_id, end_station_id, avg(duration_minutes) AS route_minutes
    FROM one_way GROUP BY ALL HAVING count(DISTINCT bike_type) > 1
)
SELECT month_start, bike_type, count(*) AS ride_count, avg(duration_minutes) AS average_minutes,
       avg(route_minutes) AS expected_minutes,
       avg(duration_minutes) / avg(route_minutes) AS time_ratio
FROM one_way JOIN shared_routes USING (month_start, start_station_id, end_station_id)
GROUP BY month_start, bike_type
