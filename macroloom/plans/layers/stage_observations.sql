-- uses: clean_observations
SELECT series_id, date AS observation_date, value, is_anomaly, is_gap, anomaly_zscore,
       value_mom_change AS value_mom_pct_change, value_yoy_change AS value_yoy_pct_change,
       value_rolling_12m AS value_rolling_12m_avg,
       category, frequency, realtime_start, realtime_end, fetched_at
FROM clean_observations
