-- uses: monthly_values
WITH changes AS (
    SELECT now.indicator, now.month, round(now.value - ago.value, 6) AS change
    FROM monthly_values now
    JOIN monthly_values ago
      ON ago.series_id = now.series_id AND ago.month = now.month - INTERVAL 3 MONTH
    WHERE now.indicator IS NOT NULL
)
SELECT indicator, month, count(*) FILTER (change > 0) AS n_rising,
       count(*) FILTER (change < 0) AS n_falling, count(*) FILTER (change = 0) AS n_flat,
       100 * (n_rising + n_flat / 2) / count(*) AS diffusion
FROM changes
GROUP BY indicator, month
