-- uses: present_values
WITH periods AS (
    SELECT series_id, economy_id, indicator,
           CASE frequency WHEN 'q' THEN 'quarter' WHEN 'a' THEN 'year' ELSE 'month' END AS grain,
           date_trunc(grain, date) AS period_start, round(avg(value), 10) AS mean, count(*) AS n
    FROM present_values JOIN series_registry USING (series_id)
    GROUP BY ALL
), months AS (
    SELECT series_id, economy_id, indicator, grain, unnest(range(
        min(period_start), max(period_start) + ('1 ' || grain)::INTERVAL, INTERVAL 1 MONTH
    ))::DATE AS month
    FROM periods
    GROUP BY series_id, economy_id, indicator, grain
)
SELECT m.series_id, month, m.economy_id, m.indicator, mean AS value, coalesce(n, 0) AS n_values
FROM months m
LEFT JOIN periods p ON p.series_id = m.series_id AND period_start = date_trunc(m.grain, month)
