-- uses: present_values, series_baselines
SELECT series_id, economy_id, indicator, frequency,
       date_trunc('month', date)::DATE AS month, avg(value) AS value
FROM present_values
LEFT JOIN series_baselines USING (series_id)
LEFT JOIN series_registry USING (series_id)
WHERE deviation IS NULL OR abs(value - mean) / deviation <= 4
GROUP BY ALL
