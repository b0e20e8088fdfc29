-- uses: vintages
WITH changes AS (
    SELECT *,
           value - lag(value) OVER (PARTITION BY series_id, date ORDER BY realtime_start) AS change
    FROM vintages
)
SELECT series_id, realtime_start, count(*) AS n_revised, count(*) FILTER (change > 0) AS n_upward,
       min(date) AS first_date, max(date) AS last_date,
       avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM changes
WHERE change != 0
GROUP BY ALL
HAVING count(*) >= 12
