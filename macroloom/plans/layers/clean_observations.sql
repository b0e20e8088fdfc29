-- uses: current_values, series_baselines, expected_dates
WITH complete AS (
    SELECT current_values.*, abs(value - mean) / deviation AS anomaly_zscore, false AS is_gap
    FROM current_values LEFT JOIN series_baselines USING (series_id)
    UNION ALL BY NAME
    SELECT *, true AS is_gap FROM expected_dates ANTI JOIN current_values USING (series_id, date)
), sized AS (
    SELECT *, CASE arg_min(frequency, date) OVER (PARTITION BY series_id)
                  WHEN 'd' THEN 252 WHEN 'q' THEN 4 WHEN 'a' THEN 1 ELSE 12 END AS n
    FROM complete
)
SELECT series_id, date, value, realtime_start, realtime_end, category, frequency, fetched_at,
       coalesce(anomaly_zscore > 4, false) AS is_anomaly, anomaly_zscore, is_gap,
       if(lag(value) OVER by_date = 0, nullif(sign(value), 0) * 'inf'::DOUBLE,
          value / lag(value) OVER by_date - 1) AS value_mom_change,
       if(lag(value, n) OVER by_date = 0, nullif(sign(value), 0) * 'inf'::DOUBLE,
          value / lag(value, n) OVER by_date - 1) AS value_yoy_change,
       if(count(value) OVER past_year >= 3, avg(value) OVER past_year, NULL) AS value_rolling_12m
FROM sized
WINDOW by_date AS (PARTITION BY series_id ORDER BY date),
       past_year AS (PARTITION BY series_id ORDER BY date ROWS n - 1 PRECEDING)
