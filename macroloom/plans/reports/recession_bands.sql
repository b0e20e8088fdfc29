-- uses: economic_dashboard
WITH steps AS (
    SELECT *, observation_date - lag(observation_date)
                  OVER (PARTITION BY economy_id ORDER BY observation_date) AS step
    FROM economic_dashboard
    WHERE in_recession
), numbered AS (
    SELECT *, count(*) FILTER (step > 50)
                  OVER (PARTITION BY economy_id ORDER BY observation_date) AS band
    FROM steps
)
SELECT economy_id, min(observation_date) AS band_start, last_day(max(observation_date)) AS band_end,
       count(*) AS n_rows, arg_min(recession_name, observation_date) AS recession_name
FROM numbered
GROUP BY economy_id, band
