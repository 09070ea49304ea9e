WITH cells AS (
    SELECT partition_date AS date,
           unnest(['subscriber_type', 'bike_type', 'start_hour', 'duration_band']) AS aspect,
           unnest([subscriber_type, bike_type, partition_hour::VARCHAR,
                   (CASE WHEN duration_minutes < 1 THEN 0
                         ELSE pow(2, floor(log2(duration_minutes))) END)::BIGINT::VARCHAR]) AS cell
    FROM loaded_trips
),
counts AS (
    SELECT date, aspect, cell, count(*) FILTER (is_own) AS n, count(*) FILTER (NOT is_own) AS usual
    FROM (
        SELECT *, true AS is_own FROM cells
        UNION ALL
        SELECT date + unnest([7, 14, 21, 28]), aspect, cell, false FROM cells
    )
    GROUP BY ALL
),
mixes AS (
    SELECT *, sum(n) OVER mix AS total, sum(usual) OVER mix AS usual_total
    FROM counts
    WINDOW mix AS (PARTITION BY date, aspect)
)
SELECT date, aspect, total::BIGINT AS row_count,
       sum(abs(n / total - usual / usual_total)) / 2 AS drift,
       first(cell ORDER BY abs(n * usual_total - usual * total) DESC, cell NULLS FIRST)
           AS most_shifted_value
FROM mixes
WHERE total > 0 AND usual_total > 0
GROUP BY ALL
