-- uses: usable_quotes
WITH steps AS (
    SELECT *,
           event_time - lag(event_time) OVER (PARTITION BY series_id ORDER BY event_time) AS silence
    FROM usable_quotes
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY series_id ORDER BY event_time) AS session
    FROM steps
)
SELECT series_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_quotes, min(value) AS low_value, max(value) AS high_value
FROM numbered
GROUP BY series_id, session
