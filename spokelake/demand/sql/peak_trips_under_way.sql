WITH events AS (
    SELECT start_time AS instant, 1 AS step FROM rides
    UNION ALL SELECT end_time, -1 FROM rides
    UNION ALL SELECT end_time::DATE::TIMESTAMP, 0 FROM rides
),
levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM events
    GROUP BY instant
)
SELECT instant::DATE AS date, under_way AS peak_count, instant AS peak_time
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1
