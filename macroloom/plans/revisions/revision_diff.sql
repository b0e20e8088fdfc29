-- uses: current_values, landed_values
SELECT series_id, date, a.value AS value_prior, b.value AS value_current,
       abs(b.value - a.value) AS absolute_change,
       (b.value - a.value) / nullif(abs(a.value), 0) AS relative_change
FROM current_values a JOIN landed_values b USING (series_id, date)
WHERE a.value != b.value
