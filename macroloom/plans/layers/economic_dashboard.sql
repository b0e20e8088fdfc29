-- uses: macro_indicators
WITH tagged AS (
    SELECT *, (
        SELECT first(recession_name ORDER BY recession_start, recession_name)
        FROM recession_periods r
        WHERE r.economy_id = m.economy_id
          AND recession_start <= observation_date AND observation_date <= recession_end
    ) AS recession_name
    FROM macro_indicators m
), unrounded AS (
    SELECT *, lag(unemployment_rate, 12) OVER by_date AS unemployment_rate_1y_ago,
           lag(fed_funds_rate, 12) OVER by_date AS fed_funds_rate_1y_ago,
           sign(unemployment_rate - lag(unemployment_rate, 3) OVER by_date) AS labor_sign,
           sign(cpi_yoy - lag(cpi_yoy, 3) OVER by_date) AS price_sign,
           avg(unemployment_rate) OVER (by_date ROWS 2 PRECEDING) AS unemployment_3m_avg,
           avg(cpi_yoy) OVER (by_date ROWS 2 PRECEDING) AS inflation_3m_avg
    FROM tagged
    WINDOW by_date AS (PARTITION BY economy_id ORDER BY observation_date)
), rounded AS (
    SELECT *, [
        try_cast(round(try_cast(figure AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
        FOR figure IN [
            unemployment_rate - unemployment_rate_1y_ago, fed_funds_rate - fed_funds_rate_1y_ago,
            100 * m2_yoy_growth, 100 * cpi_yoy, 100 * pce_yoy
        ]
    ] AS printed
    FROM unrounded
)
SELECT economy_id, observation_date, year(observation_date)::INT AS observation_year,
       month(observation_date)::INT AS observation_month,
       strftime(observation_date, '%Y-%m') AS year_month,
       recession_name IS NOT NULL AS in_recession, recession_name,
       CASE WHEN in_recession THEN 'Recession'
            WHEN unemployment_rate < 4.5 AND cpi_yoy > 0.015 AND yield_spread_10y2y_avg > 0
                THEN 'Expansion'
            WHEN unemployment_rate >= 4.5 AND cpi_yoy < 0.02 THEN 'Slowdown'
            ELSE 'Uncertain' END AS business_cycle_phase,
       unemployment_rate, unemployment_3m_avg,
       CASE labor_sign WHEN -1 THEN 'Improving' WHEN 1 THEN 'Deteriorating' ELSE 'Stable' END
           AS labor_market_trend,
       unemployment_rate_1y_ago, printed[1] AS unemployment_yoy_delta, nonfarm_payrolls,
       job_openings, fed_funds_rate, fed_funds_rate_1y_ago, printed[2] AS fed_funds_yoy_delta,
       real_fed_funds_rate, m2_money_supply, printed[3] AS m2_yoy_pct, cpi, core_cpi, pce,
       printed[4] AS cpi_yoy_pct, printed[5] AS pce_yoy_pct, inflation_3m_avg,
       CASE price_sign WHEN -1 THEN 'Decelerating' WHEN 1 THEN 'Accelerating' ELSE 'Stable' END
           AS inflation_trend,
       treasury_10y_avg, treasury_2y_avg,
       try_cast(round(try_cast(yield_spread_10y2y_avg AS DECIMAL(38, 10)), 3) AS DECIMAL(18, 3))
           AS yield_spread_10y2y,
       yield_curve_inverted
FROM rounded
