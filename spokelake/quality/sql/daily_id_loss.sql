WITH ids AS (
    SELECT partition_date AS date,
           unnest(['trip_id', 'bike_id', 'end_station_id']) AS column_name,
           unnest([raw_trip_id, raw_bike_id, raw_end_station_id]) AS raw,
           unnest([trip_id, bike_id, end_station_id]) AS number
    FROM typed_trips
    WHERE start_time IS NOT NULL
),
fates AS (
    SELECT date, column_name,
           CASE WHEN number IS NOT NULL THEN 'kept'
                WHEN raw IS NULL THEN 'missing'
                WHEN regexp_full_match(raw, '[\x00-\x20\x7F]*[+-]?[0-9]+\.?[0-9]*[\x00-\x20\x7F]*')
                    THEN 'too_large'
                ELSE 'malformed' END AS fate
    FROM ids
)
SELECT date, column_name,
       count(*) FILTER (fate = 'kept') AS kept_count,
       count(*) FILTER (fate = 'missing') AS missing_count,
       count(*) FILTER (fate = 'too_large') AS too_large_count,
       count(*) FILTER (fate = 'malformed') AS malformed_count,
       count(*) FILTER (fate <> 'kept') / count(*) AS loss_share
FROM fates
GROUP BY ALL
