SELECT * REPLACE (make_timestamp(epoch_us(start_time)) AS start_time) FROM trips
