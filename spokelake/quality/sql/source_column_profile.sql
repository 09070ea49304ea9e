WITH names AS (
    SELECT unnest(['trip_id', 'subscriber_type', 'bike_id', 'bike_type', 'start_station_name',
                   'end_station_id', 'end_station_name']) AS column_name, true AS is_text
    UNION ALL
    SELECT unnest(['start_time', 'start_station_id', 'duration_minutes']), false
),
frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT END
           AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, is_text
