-- uses: current_values
WITH earliest AS (
    SELECT *, max(date) OVER (PARTITION BY series_id) AS last_date
    FROM current_values
    QUALIFY date = min(date) OVER (PARTITION BY series_id)
), every_day AS (
    SELECT series_id, category, frequency, fetched_at,
           unnest(generate_series(date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM earliest
)
SELECT * FROM every_day
WHERE CASE frequency
    WHEN 'd' THEN isodow(date) <= 5
    WHEN 'm' THEN date = date_trunc('month', date)
    WHEN 'q' THEN date = date_trunc('quarter', date)
    WHEN 'a' THEN date = date_trunc('year', date)
END
