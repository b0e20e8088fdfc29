-- uses: present_values
WITH daily AS (
    SELECT series_id, date, value, (date - INTERVAL 1 YEAR)::DATE AS target
    FROM present_values JOIN series_registry USING (series_id)
    WHERE frequency IN ('d', 'w')
)
SELECT now.series_id, now.date, now.value,
       if(ago.date >= now.target - 7, ago.date, NULL) AS base_date,
       if(ago.date >= now.target - 7, ago.value, NULL) AS base_value,
       now.value - base_value AS change, now.value / nullif(base_value, 0) - 1 AS growth
FROM daily now ASOF LEFT JOIN daily ago ON ago.series_id = now.series_id AND ago.date <= now.target
