-- uses: present_values
WITH periodic AS (
    SELECT series_id, date, value,
           CASE frequency WHEN 'm' THEN 1 WHEN 'q' THEN 3 WHEN 'a' THEN 12 END AS length
    FROM present_values JOIN series_registry USING (series_id)
    WHERE day(date) = 1 AND (month(date) - 1) % length = 0
), changes AS (
    SELECT x.series_id, x.date, x.value, x.value - p.value AS change,
           x.value - y.value AS change_year,
           100 * (x.value / nullif(p.value, 0) - 1) AS pct_change,
           100 * (x.value / nullif(y.value, 0) - 1) AS pct_change_year,
           if(x.value > 0 AND p.value > 0, 100 * (pow(x.value / p.value, 12 / x.length) - 1), NULL)
               AS pct_change_annualized,
           if(x.value > 0 AND p.value > 0, 100 * ln(x.value / p.value), NULL) AS log_change
    FROM periodic x
    LEFT JOIN periodic p ON p.series_id = x.series_id AND p.date = x.date - to_months(x.length)
    LEFT JOIN periodic y ON y.series_id = x.series_id AND y.date = x.date - INTERVAL 1 YEAR
)
SELECT series_id, date, value, if(isfinite(COLUMNS('.*change.*')), COLUMNS('.*change.*'), NULL)
FROM changes
