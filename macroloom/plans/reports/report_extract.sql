-- uses: economic_dashboard
SELECT economy_id, observation_date, in_recession, recession_name, unemployment_rate,
       unemployment_3m_avg, cpi_yoy_pct::DOUBLE AS cpi_yoy_pct, fed_funds_rate, real_fed_funds_rate,
       yield_spread_10y2y::DOUBLE AS yield_spread_10y2y,
       CASE yield_spread_10y2y < 0 WHEN true THEN 'inverted' WHEN false THEN 'normal' END
           AS curve_side
FROM economic_dashboard
