-- uses: usable_quotes
SELECT series_id, event_time, event_id, value,
       min(value) OVER series AS low_value, max(value) OVER series AS high_value
FROM usable_quotes
WINDOW series AS (PARTITION BY series_id)
QUALIFY row_number() OVER (series ORDER BY event_time DESC, event_id DESC) = 1
