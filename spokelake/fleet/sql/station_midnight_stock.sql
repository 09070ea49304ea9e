WITH nights AS (
    SELECT DATE '2023-12-12' + n::INTEGER AS date
    FROM range(DATE '2024-05-05' - DATE '2023-12-12' + 1) AS days(n)
), last_trips AS (
    SELECT date, end_station_id,
           CASE WHEN coalesce(duration_minutes, 0) < 43200
                THEN date - (start_time + to_minutes(greatest(duration_minutes, 0)))::DATE
           END AS days_parked
    FROM nights JOIN loaded_trips ON partition_date BETWEEN DATE '2023-12-12' AND date
    WHERE bike_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, bike_id
        ORDER BY start_time DESC, duration_minutes DESC NULLS LAST, end_station_id DESC NULLS LAST
    ) = 1
)
SELECT end_station_id AS station_id, date, count(*) AS bike_count,
       count(*) FILTER (days_parked > 0) AS idle_count,
       count(*) FILTER (days_parked >= 14) AS long_standing_count
FROM last_trips WHERE end_station_id IS NOT NULL AND days_parked >= 0 GROUP BY ALL
