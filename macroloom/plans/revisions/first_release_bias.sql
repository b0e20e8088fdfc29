-- uses: vintages
WITH dates AS (
    SELECT series_id, min(realtime_start) - date AS lag_days,
           arg_max(value, realtime_start) - arg_min(value, realtime_start) AS revision
    FROM vintages
    WHERE value IS NOT NULL
    GROUP BY series_id, date
)
SELECT series_id, count(*) AS n_dates, count(*) FILTER (revision != 0) AS n_revised,
       count(*) FILTER (revision > 0) AS n_upward, round(avg(revision), 10) AS mean_revision,
       round(avg(abs(revision)), 10) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision,
       median(lag_days::DOUBLE) AS median_lag_days
FROM dates
GROUP BY series_id
