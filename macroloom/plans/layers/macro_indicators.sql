-- uses: clean_observations
WITH figures AS (
    SELECT economy_id,
           if(c.category = 'yield', date_trunc('month', date)::DATE, date) AS observation_date,
           c.category || '/' || indicator AS name,
           avg(value) AS mean, any_value(value_yoy_change) AS change
    FROM clean_observations c JOIN series_registry USING (series_id)
    WHERE NOT (is_gap OR is_anomaly) AND c.category IN ('labor', 'inflation', 'monetary', 'yield')
    GROUP BY ALL
), gathered AS (
    SELECT economy_id, observation_date,
           map_from_entries(list((name, mean))) AS levels,
           map_from_entries(list((name, change))) AS changes
    FROM figures
    GROUP BY ALL
)
SELECT economy_id, observation_date,
       levels['labor/unemployment_rate'] AS unemployment_rate,
       levels['labor/nonfarm_payrolls'] AS nonfarm_payrolls,
       levels['labor/job_openings'] AS job_openings,
       changes['labor/unemployment_rate'] AS unemployment_yoy,
       levels['inflation/cpi'] AS cpi,
       levels['inflation/pce'] AS pce,
       levels['inflation/core_cpi'] AS core_cpi,
       changes['inflation/cpi'] AS cpi_yoy,
       changes['inflation/pce'] AS pce_yoy,
       levels['monetary/fed_funds_rate'] AS fed_funds_rate,
       levels['monetary/m2_money_supply'] AS m2_money_supply,
       changes['monetary/m2_money_supply'] AS m2_yoy_growth,
       round(levels['yield/treasury_10y'], 10) AS treasury_10y_avg,
       round(levels['yield/treasury_2y'], 10) AS treasury_2y_avg,
       round(levels['yield/yield_spread_10y2y'], 10) AS yield_spread_10y2y_avg,
       (yield_spread_10y2y_avg < 0) IS TRUE AS yield_curve_inverted,
       fed_funds_rate - 100 * cpi_yoy AS real_fed_funds_rate
FROM gathered
