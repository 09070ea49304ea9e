WITH starts AS (
    SELECT start_station_id AS station_id, partition_date AS date, count(*) AS trip_count
    FROM loaded_trips
    WHERE partition_date BETWEEN DATE '2023-12-12' AND DATE '2024-05-05'
    GROUP BY ALL
), spells AS (
    SELECT station_id, date + 1 AS first_idle_date,
           lead(date, 1, DATE '2024-05-06') OVER (PARTITION BY station_id ORDER BY date) - 1
               AS last_idle_date
    FROM starts
    QUALIFY last_idle_date - date >= 7
), nearest AS (
    SELECT station_id, neighbour_id, round(metres)::BIGINT AS distance_metres,
           row_number() OVER (PARTITION BY station_id ORDER BY round(metres), neighbour_id) AS place
    FROM station_distances
    QUALIFY place <= 3
)
SELECT station_id, first_idle_date, last_idle_date, place::INTEGER AS ranking, neighbour_id,
       distance_metres,
       (SELECT coalesce(sum(trip_count), 0) FROM starts WHERE starts.station_id = neighbour_id
        AND date BETWEEN first_idle_date - 28 AND first_idle_date - 1)
           / least(28, first_idle_date - DATE '2023-12-12') AS starts_before,
       (SELECT coalesce(sum(trip_count), 0) FROM starts WHERE starts.station_id = neighbour_id
        AND date BETWEEN first_idle_date AND last_idle_date)
           / (last_idle_date - first_idle_date + 1) AS starts_during
FROM spells JOIN nearest USING (station_id)
