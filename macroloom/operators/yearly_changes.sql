-- uses: monthly_values
SELECT now.economy_id, now.indicator, now.month, now.value, now.value - ago.value AS change,
       if(now.value > 0 AND ago.value > 0, now.value / ago.value, NULL) AS ratio
FROM monthly_values now
JOIN monthly_values ago ON ago.series_id = now.series_id AND ago.month = now.month - INTERVAL 1 YEAR
