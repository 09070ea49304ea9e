WITH undated AS (
    SELECT trip_id, start_time FROM typed_trips
    WHERE start_time IS NULL OR start_time < TIMESTAMP '2023-12-12'
), sound AS (
    SELECT trip_id, start_time FROM typed_trips WHERE start_time >= TIMESTAMP '2023-12-12'
), sides AS (
    SELECT DISTINCT trip_id,
           (SELECT max(trip_id) FROM sound WHERE sound.trip_id <= undated.trip_id) AS below,
           (SELECT min(trip_id) FROM sound WHERE sound.trip_id >= undated.trip_id) AS above
    FROM undated
), neighbours AS (
    SELECT sides.trip_id, min(start_time) AS earliest_start, max(start_time) AS latest_start,
           bool_and(below IS NOT NULL AND above IS NOT NULL) AS is_enclosed
    FROM sides JOIN sound ON sound.trip_id IN (below, above)
    GROUP BY sides.trip_id
)
SELECT trip_id, start_time, earliest_start, latest_start,
       CASE WHEN is_enclosed AND earliest_start::DATE = latest_start::DATE
            THEN earliest_start::DATE END AS inferred_date
FROM undated LEFT JOIN neighbours USING (trip_id)
