-- uses: present_values
SELECT series_id, date, value, count(*) OVER baseline::INT AS n_baseline,
       avg(value) OVER baseline AS baseline_mean,
       stddev_samp(value) OVER baseline AS baseline_stddev,
       (value - baseline_mean) / nullif(baseline_stddev, 0) AS zscore
FROM present_values
WINDOW baseline AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 36 PRECEDING AND 1 PRECEDING)
QUALIFY n_baseline >= 10 AND min(value) OVER baseline < max(value) OVER baseline
    AND round(abs(zscore), 8) > 4
