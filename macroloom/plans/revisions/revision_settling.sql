-- uses: vintages
WITH figures AS (
    SELECT * FROM vintages WHERE value IS NOT NULL
), observations AS (
    SELECT series_id, date, min(realtime_start) AS released_on,
           arg_max(value, realtime_start) AS latest
    FROM figures
    GROUP BY ALL
    HAVING released_on + INTERVAL 36 MONTH <= (SELECT max(realtime_start) FROM raw_observations)
), ages AS (
    SELECT *, (released_on + to_months(age_months))::DATE AS seen_on
    FROM (SELECT *, unnest([0, 1, 3, 12, 36]) AS age_months FROM observations)
)
SELECT indicator, age_months, count(*) AS n_figures, avg((value = latest)::INT) AS settled_share,
       avg(if(value = latest, 0, 2 * abs(latest - value) / (abs(latest) + abs(value))))
           AS mean_remaining_revision
FROM ages a
ASOF JOIN figures f ON f.series_id = a.series_id AND f.date = a.date AND realtime_start <= seen_on
JOIN series_registry r ON r.series_id = a.series_id
GROUP BY ALL
