-- uses: usable_quotes, series_baselines
SELECT event_id, series_id, event_time, value, abs(value - mean) / deviation AS zscore,
       if(zscore IS NULL, 'no_baseline', 'outlier') AS reason
FROM usable_quotes LEFT JOIN series_baselines USING (series_id)
WHERE zscore IS NULL OR zscore > 4
