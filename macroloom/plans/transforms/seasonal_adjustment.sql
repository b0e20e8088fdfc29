-- uses: monthly_values
WITH trended AS (
    SELECT series_id, month, value,
           if(count(*) OVER wide = 13, (sum(value) OVER wide + sum(value) OVER narrow) / 24, NULL)
               AS trend
    FROM monthly_values
    WHERE frequency = 'm'
    WINDOW wide AS (PARTITION BY series_id ORDER BY month
                    RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH FOLLOWING),
           narrow AS (PARTITION BY series_id ORDER BY month
                      RANGE BETWEEN INTERVAL 5 MONTH PRECEDING AND INTERVAL 5 MONTH FOLLOWING)
    QUALIFY min(value) OVER (PARTITION BY series_id) > 0
), factors AS (
    SELECT series_id, month(month) AS season,
           avg(value / trend) / avg(avg(value / trend)) OVER (PARTITION BY series_id) AS factor
    FROM trended
    WHERE trend IS NOT NULL
    GROUP BY series_id, season
    QUALIFY count(*) OVER (PARTITION BY series_id) = 12
)
SELECT t.*, factor AS seasonal_factor, value / factor AS adjusted_value
FROM trended t JOIN factors f ON f.series_id = t.series_id AND season = month(month)
