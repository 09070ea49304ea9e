SELECT partition_date AS date,
       coalesce(nullif(lower(trim(bike_type, ' ')), ''), 'unknown') AS bike_type,
       count(*) AS ride_count, count(metres) AS measured_count, sum(metres) / 1000 AS total_km,
       sum(metres) / 1000 / (sum(duration_minutes) FILTER (metres IS NOT NULL) / 60) AS average_kmh
FROM loaded_trips
LEFT JOIN station_distances
  ON station_id = CASE WHEN duration_minutes BETWEEN 1 AND 1440 THEN start_station_id END
 AND neighbour_id = end_station_id
GROUP BY 1, 2
