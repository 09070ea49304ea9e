SELECT * FROM loaded_wide WHERE partition_date BETWEEN DATE '2024-04-30' AND DATE '2024-05-02'
UNION ALL
SELECT * FROM loaded_prior WHERE partition_date NOT BETWEEN DATE '2024-04-30' AND DATE '2024-05-02'
