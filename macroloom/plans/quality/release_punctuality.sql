-- uses: owed_figures
WITH delays AS (SELECT *, published_on - scheduled_date AS delay FROM owed_figures)
SELECT release_id, year(scheduled_date)::INT AS year, count(*) AS n_due,
       count(*) FILTER (delay > 0) AS n_late, count(*) - count(delay) AS n_missing,
       count(*) FILTER (delay <= 0) / count(*) AS punctual_share,
       avg(delay) FILTER (delay > 0) AS mean_days_late,
       (max(delay) FILTER (delay > 0))::INT AS max_days_late
FROM delays
GROUP BY 1, 2
