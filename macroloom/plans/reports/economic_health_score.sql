-- uses: macro_indicators
WITH components AS (
    SELECT economy_id, observation_date, unnest([1, 2, 3]) AS component,
           unnest([-unemployment_rate, -abs(cpi_yoy - 0.02), yield_spread_10y2y_avg]) AS value
    FROM macro_indicators
), present AS (
    SELECT * FROM components WHERE isfinite(value)
), scales AS (
    SELECT economy_id, component, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM present
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(value) < max(value)
)
SELECT economy_id, observation_date, count(*)::INT AS n_components,
       50 + 10 * avg(greatest(-3, least(3, (value - mean) / deviation))) AS health_score
FROM present JOIN scales USING (economy_id, component)
GROUP BY ALL
HAVING count(*) >= 2
