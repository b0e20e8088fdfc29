-- uses: monthly_values
WITH months AS (
    SELECT economy_id, month, jobs.value * rate.value / (100 - rate.value) AS unemployed,
           openings.value / unemployed AS tightness
    FROM monthly_values jobs
    JOIN monthly_values openings USING (economy_id, month)
    JOIN monthly_values rate USING (economy_id, month)
    WHERE jobs.indicator = 'nonfarm_payrolls' AND jobs.value > 0
      AND openings.indicator = 'job_openings' AND openings.value >= 0
      AND rate.indicator = 'unemployment_rate' AND rate.value > 0 AND rate.value < 100
)
SELECT now.*, avg((round(past.tightness, 9) <= round(now.tightness, 9))::INT) AS history_share
FROM months now JOIN months past ON past.economy_id = now.economy_id AND past.month <= now.month
GROUP BY ALL
