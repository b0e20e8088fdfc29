-- uses: monthly_values
WITH cyclical AS (
    SELECT *, min(month) OVER whole + INTERVAL 6 MONTH <= month
              AND month <= max(month) OVER whole - INTERVAL 6 MONTH AS interior
    FROM monthly_values
    WHERE indicator IN ('nonfarm_payrolls', 'real_gdp', 'house_price_index')
    WINDOW whole AS (PARTITION BY series_id)
), candidates AS (
    SELECT a.series_id, a.month, a.value, CASE WHEN a.value > max(b.value) THEN 'peak'
                                               WHEN a.value < min(b.value) THEN 'trough' END AS kind
    FROM cyclical a
    JOIN cyclical b
      ON b.series_id = a.series_id AND abs(date_diff('month', a.month, b.month)) BETWEEN 1 AND 6
    WHERE a.interior
    GROUP BY 1, 2, 3
    HAVING kind IS NOT NULL AND min(b.month) < a.month AND max(b.month) > a.month
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month)
                  - row_number() OVER (PARTITION BY series_id, kind ORDER BY month) AS run
    FROM candidates
), kept AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY series_id, kind, run ORDER BY if(kind = 'peak', -value, value), month
    ) = 1
)
SELECT series_id, month, kind, value,
       date_diff('month', lag(month) OVER (PARTITION BY series_id ORDER BY month), month)::INT
           AS months_since_previous
FROM kept
