-- uses: clean_observations
WITH good AS (SELECT * FROM clean_observations WHERE value IS NOT NULL AND NOT is_anomaly)
SELECT c.series_id, c.date,
       if(a.date < b.date,
          round(a.value + (b.value - a.value) * (c.date - a.date) / (b.date - a.date), 10),
          a.value) AS filled_value,
       CASE WHEN a.date = c.date THEN 'observed' WHEN a.date < b.date THEN 'interpolated'
            WHEN a.date IS NOT NULL THEN 'carried' ELSE 'none' END AS method,
       a.date AS last_good_date
FROM clean_observations c
ASOF LEFT JOIN good a ON a.series_id = c.series_id AND a.date <= c.date
ASOF LEFT JOIN good b ON b.series_id = c.series_id AND b.date >= c.date
