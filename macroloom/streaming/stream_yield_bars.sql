-- uses: usable_quotes
SELECT series_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       first(value ORDER BY event_time, event_id) AS open_value,
       max(value) AS high_value, min(value) AS low_value,
       last(value ORDER BY event_time, event_id) AS close_value,
       round(avg(value), 10) AS mean_value, count(*) AS n_quotes
FROM usable_quotes
GROUP BY ALL
