-- uses: monthly_values
WITH smoothed AS (
    SELECT economy_id, month, avg(value) OVER recent AS rate_3m
    FROM monthly_values
    WHERE indicator = 'unemployment_rate'
    WINDOW recent AS (PARTITION BY economy_id ORDER BY month RANGE INTERVAL 2 MONTH PRECEDING)
    QUALIFY count(*) OVER recent = 3
), rises AS (
    SELECT now.*, min(past.rate_3m) AS prior_low, round(now.rate_3m - prior_low, 6) AS rise,
           rise >= 0.5 AS alert
    FROM smoothed now
    JOIN smoothed past ON past.economy_id = now.economy_id
        AND past.month < now.month AND past.month >= now.month - INTERVAL 12 MONTH
    GROUP BY 1, 2, 3
)
SELECT now.*, now.alert AND ago.alert IS NOT TRUE AS is_onset
FROM rises now
LEFT JOIN rises ago ON ago.economy_id = now.economy_id AND ago.month = now.month - INTERVAL 1 MONTH
