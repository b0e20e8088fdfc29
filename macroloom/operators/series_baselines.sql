-- uses: present_values
SELECT series_id, avg(value) AS mean, stddev_samp(value) AS deviation
FROM present_values
GROUP BY ALL
HAVING count(*) >= 10 AND min(value) < max(value)
