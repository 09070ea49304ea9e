WITH legs AS (
    SELECT * FROM rides
    WHERE bike_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bike_id, start_time ORDER BY duration_minutes, start_station_id, end_station_id
    ) = 1
),
stays AS (
    SELECT start_station_id AS station_id,
           epoch_us(start_time) - epoch_us(lag(end_time) OVER by_start) AS micros
    FROM legs
    WINDOW by_start AS (PARTITION BY bike_id ORDER BY start_time)
    QUALIFY start_station_id = lag(end_station_id) OVER by_start AND micros >= 0
)
SELECT station_id, n AS stay_count, sorted[(50 * n + 99) // 100] AS p50_minutes,
       sorted[(90 * n + 99) // 100] AS p90_minutes
FROM (
    SELECT station_id, count(*) AS n, list_sort(list(micros // 60000000)) AS sorted
    FROM stays
    GROUP BY ALL
)
