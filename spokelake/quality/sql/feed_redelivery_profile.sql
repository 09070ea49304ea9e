WITH kinds AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
           CASE WHEN trip_id IS NULL THEN 'unidentified'
                WHEN delivery_id = min(delivery_id) OVER (PARTITION BY trip_id) THEN 'new'
                WHEN delivery_id = min(delivery_id) OVER same_values THEN 'amendment'
                ELSE 'repeat' END AS kind
    FROM typed_feed
    WINDOW same_values AS (
        PARTITION BY trip_id, subscriber_type, bike_id, bike_type, start_time, start_station_id,
                     start_station_name, end_station_id, end_station_name, duration_minutes
    )
)
SELECT received_date, count(*) AS deliveries,
       count(*) FILTER (kind = 'new') AS new_trips,
       count(*) FILTER (kind = 'amendment') AS amendments,
       count(*) FILTER (kind = 'repeat') AS repeats,
       count(*) FILTER (kind = 'unidentified') AS unidentified
FROM kinds
GROUP BY ALL
