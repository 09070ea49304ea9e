WITH RECURSIVE routed AS (
    SELECT * FROM rides WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
),
legs AS (
    SELECT start_station_id, end_station_id, quantile_disc(duration_minutes, 0.5) AS leg_minutes
    FROM routed
    GROUP BY ALL
),
hub AS (
    SELECT start_station_id FROM routed
    GROUP BY ALL
    ORDER BY count(*) DESC, start_station_id
    LIMIT 1
),
-- The best times with at most so many legs, for as long as another leg improves any of them.
best AS (
    SELECT 0 AS most_legs, start_station_id AS station_id, 0::BIGINT AS total, true AS improved
    FROM hub
    UNION ALL
    SELECT most_legs + 1, station_id, min(total),
           min(total) IS DISTINCT FROM min(total) FILTER (is_known)
    FROM (
        SELECT most_legs, station_id, total, true AS is_known FROM best
        UNION ALL
        SELECT most_legs, end_station_id, total + leg_minutes, false
        FROM best JOIN legs ON start_station_id = station_id
    )
    WHERE (SELECT bool_or(improved) FROM best)
    GROUP BY most_legs, station_id
)
SELECT station_id, total AS total_minutes, most_legs AS leg_count
FROM best
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY total, most_legs) = 1
