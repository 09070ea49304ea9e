SELECT * FROM loaded_prior
WHERE partition_date BETWEEN DATE '2024-04-29' AND DATE '2024-04-30'
  AND partition_hour BETWEEN 7 AND 10
