-- uses: clean_observations
SELECT category, frequency, count(DISTINCT series_id) AS n_series, count(*) AS n_rows,
       count(value) AS n_values, count(*) FILTER (is_gap) AS n_gaps,
       count(*) FILTER (is_anomaly) AS n_anomalies, min(date) AS first_date, max(date) AS last_date
FROM clean_observations
GROUP BY ALL
