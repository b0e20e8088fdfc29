-- uses: report_extract
WITH steps AS (
    SELECT *, observation_date - lag(observation_date)
                  OVER (PARTITION BY economy_id ORDER BY observation_date) AS step
    FROM report_extract
    WHERE yield_spread_10y2y < 0
), numbered AS (
    SELECT *, count(*) FILTER (step > 50)
                  OVER (PARTITION BY economy_id ORDER BY observation_date) AS band
    FROM steps
)
SELECT economy_id, min(observation_date) AS band_start, last_day(max(observation_date)) AS band_end,
       count(*) AS n_months, min(yield_spread_10y2y) AS deepest_spread,
       first(observation_date ORDER BY yield_spread_10y2y, observation_date) AS deepest_month
FROM numbered
GROUP BY economy_id, band
