SELECT partition_date,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'extra') AS extra_rows,
       CASE WHEN stored_rows = 0 THEN 'not_loaded'
            WHEN missing_rows + extra_rows = 0 THEN 'current'
            ELSE 'stale' END AS status
FROM (
    SELECT 'source' AS side, * FROM loaded_trips
    UNION ALL SELECT 'stored', * FROM loaded_prior
    UNION ALL SELECT 'missing', * FROM (FROM loaded_trips EXCEPT ALL FROM loaded_prior)
    UNION ALL SELECT 'extra', * FROM (FROM loaded_prior EXCEPT ALL FROM loaded_trips)
)
GROUP BY partition_date
