WITH windows AS (
    SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
           time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM yield_quotes
)
SELECT window_start, count(*) AS n_deliveries, count(*) - count(DISTINCT event_id) AS n_duplicates,
       count(DISTINCT event_id)
           FILTER (series_id IS NULL OR event_time IS NULL OR isfinite(value) IS NOT TRUE)
           AS n_broken,
       count(DISTINCT event_id) FILTER (delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM windows
GROUP BY window_start
