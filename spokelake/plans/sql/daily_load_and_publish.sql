SELECT * FROM loaded_trips WHERE partition_date IN (DATE '2024-04-28', DATE '2024-04-29')
