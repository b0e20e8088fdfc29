-- uses: clean_observations
WITH loaded AS (SELECT series_id, count(*) AS raw_rows FROM raw_observations GROUP BY series_id)
SELECT series_id, raw_rows, raw_rows - count(*) FILTER (NOT is_gap) AS dropped_rows,
       count(*) AS clean_rows, count(*) FILTER (is_gap) AS n_gaps,
       count(*) FILTER (value IS NULL AND NOT is_gap) AS n_null,
       count(*) FILTER (is_anomaly) AS n_anomalies, min(date) AS first_date, max(date) AS last_date,
       avg(value) AS mean_value,
       stddev_samp(value) * (min(value) < max(value))::INT AS stddev_value
FROM clean_observations JOIN loaded USING (series_id)
GROUP BY series_id, raw_rows
