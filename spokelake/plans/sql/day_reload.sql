SELECT * FROM loaded_trips WHERE partition_date = DATE '2024-04-29'
UNION ALL
SELECT * FROM loaded_prior WHERE partition_date <> DATE '2024-04-29'
