SELECT *, if(partition_date < DATE '2024-04-01', 'archive', 'dataset') AS stored_in
FROM loaded_trips
