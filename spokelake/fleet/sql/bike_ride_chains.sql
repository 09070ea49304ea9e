WITH legs AS (
    SELECT * FROM rides
    WHERE bike_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bike_id, start_time ORDER BY duration_minutes, start_station_id, end_station_id
    ) = 1
),
linked AS (
    SELECT *,
           start_station_id = lag(end_station_id) OVER by_start
               AND epoch_us(start_time) - epoch_us(lag(end_time) OVER by_start)
                   BETWEEN 0 AND 300000000 AS continues
    FROM legs
    WINDOW by_start AS (PARTITION BY bike_id ORDER BY start_time)
),
numbered AS (
    SELECT *,
           count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY bike_id ORDER BY start_time)
               AS chain_number
    FROM linked
)
SELECT bike_id, min(start_time) AS chain_start, arg_max(end_time, start_time) AS chain_end,
       arg_min(start_station_id, start_time) AS first_station_id,
       arg_max(end_station_id, start_time) AS last_station_id,
       count(*) AS leg_count, sum(duration_minutes)::BIGINT AS riding_minutes
FROM numbered
GROUP BY bike_id, chain_number
HAVING count(*) >= 2
