-- uses: economic_dashboard
SELECT now.economy_id, now.observation_date,
       lag(now.observation_date, 12)
           OVER (PARTITION BY now.economy_id ORDER BY now.observation_date) AS compared_date,
       now.unemployment_rate_1y_ago, ago.unemployment_rate AS unemployment_rate_by_calendar,
       now.fed_funds_rate_1y_ago, ago.fed_funds_rate AS fed_funds_rate_by_calendar
FROM economic_dashboard now
LEFT JOIN economic_dashboard ago ON ago.economy_id = now.economy_id
    AND ago.observation_year = now.observation_year - 1
    AND strftime(ago.observation_date, '%m-%d') = strftime(now.observation_date, '%m-%d')
QUALIFY compared_date != now.observation_date - INTERVAL 1 YEAR
