-- uses: vintages
SELECT series_id, date, realtime_start, realtime_end,
       lead(realtime_start) OVER (PARTITION BY series_id, date ORDER BY realtime_start)
           AS next_start,
       CASE WHEN realtime_end < realtime_start THEN 'reversed'
            WHEN coalesce(realtime_end, next_start) >= next_start THEN 'overlap'
            WHEN next_start - realtime_end > 1 THEN 'hole'
            WHEN next_start IS NULL AND realtime_end != '9999-12-31' THEN 'expired' END AS fault
FROM vintages
QUALIFY fault IS NOT NULL
