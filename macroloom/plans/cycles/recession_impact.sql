-- uses: monthly_values
WITH jobs AS (
    SELECT economy_id, month, value FROM monthly_values WHERE indicator = 'nonfarm_payrolls'
), followed AS (
    SELECT *, date_diff('month', recession_start, month) AS elapsed,
           elapsed >= 0 AND date_diff('month', recession_end, month) <= 12 AS in_downturn
    FROM recession_periods LEFT JOIN jobs USING (economy_id)
    WHERE recession_start <= recession_end
), troughs AS (
    SELECT economy_id, recession_start, recession_end, max(value) FILTER (elapsed = -1) AS baseline,
           min(value) FILTER (in_downturn) AS trough,
           first(month ORDER BY value, month) FILTER (in_downturn) AS trough_month
    FROM followed
    GROUP BY ALL
)
SELECT *, if(baseline > 0, trough / baseline - 1, NULL) AS job_change, (
    SELECT min(month) FROM jobs
    WHERE jobs.economy_id = troughs.economy_id AND month > trough_month AND value >= baseline
) AS recovery_month
FROM troughs
