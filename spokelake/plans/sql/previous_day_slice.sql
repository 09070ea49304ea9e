SELECT *
FROM (SELECT * REPLACE (make_timestamp(epoch_us(start_time)) AS start_time) FROM trips)
WHERE start_time::DATE = DATE '2024-04-29'
