SELECT *,
       sum(delivery_count) OVER (PARTITION BY start_date ORDER BY days_late)
           / sum(delivery_count) OVER (PARTITION BY start_date) AS share_received
FROM (
    SELECT partition_date AS start_date,
           (make_timestamp(epoch_us(received_at))::DATE - partition_date)::INTEGER AS days_late,
           count(*) AS delivery_count
    FROM typed_feed
    WHERE start_time IS NOT NULL
    GROUP BY ALL
)
