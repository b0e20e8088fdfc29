-- uses: present_values
WITH owned AS (
    SELECT *, CASE frequency WHEN 'q' THEN 'quarter' WHEN 'a' THEN 'year' ELSE 'month' END AS grain
    FROM present_values JOIN series_registry USING (series_id)
), prices AS (
    SELECT economy_id, date, value, unnest(['month', 'quarter', 'year']) AS grain
    FROM owned
    WHERE indicator = 'cpi' AND value > 0
), levels AS (
    SELECT economy_id, grain, date_trunc(grain, date) AS period_start, avg(value) AS level
    FROM prices
    GROUP BY ALL
)
SELECT series_id, date, o.economy_id, indicator, value AS nominal_value, own.level AS price_level,
       value * base.level / own.level AS real_value
FROM owned o
LEFT JOIN levels own ON own.economy_id = o.economy_id AND own.grain = o.grain
    AND own.period_start = date_trunc(o.grain, date)
LEFT JOIN levels base ON base.economy_id = o.economy_id AND base.grain = 'year'
    AND year(base.period_start) = 2017
WHERE indicator IN ('m2_money_supply', 'retail_sales', 'gdp', 'house_price_index', 'median_income')
