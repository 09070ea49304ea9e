WITH reported AS (
    SELECT partition_date AS date, count(trip_id) AS reported_trips,
           avg(duration_minutes) AS reported_minutes
    FROM loaded_trips GROUP BY ALL
), latest AS (
    SELECT * FROM loaded_trips WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY start_time DESC, duration_minutes DESC NULLS LAST
    ) = 1
), clean AS (
    SELECT partition_date AS date, count(*) AS clean_trips, avg(duration_minutes) AS clean_minutes
    FROM latest WHERE duration_minutes BETWEEN 1 AND 1440 GROUP BY ALL
)
SELECT date, reported_trips, coalesce(clean_trips, 0) AS clean_trips, reported_minutes,
       clean_minutes
FROM reported LEFT JOIN clean USING (date)
