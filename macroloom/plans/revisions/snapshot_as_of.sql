-- uses: vintages
SELECT as_of, series_id, date, value, realtime_start
FROM unnest(['2010-06-30', '2016-12-31', '2022-03-15']::DATE[]) AS chosen(as_of)
JOIN vintages ON realtime_start <= as_of
QUALIFY realtime_start = max(realtime_start) OVER (PARTITION BY as_of, series_id, date)
