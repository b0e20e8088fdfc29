SELECT DISTINCT * FROM yield_quotes
WHERE series_id IS NOT NULL AND isfinite(value) AND received_at <= event_time + INTERVAL 1 HOUR
