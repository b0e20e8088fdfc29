-- uses: vintages
-- Each non-null vintage of a registered series, with the days from its release to the next.
SELECT economy_id, indicator, date, value, realtime_start AS known_from,
       lead(realtime_start, 1, 'infinity'::DATE)
           OVER (PARTITION BY series_id, date ORDER BY realtime_start) AS replaced_on
FROM vintages JOIN series_registry USING (series_id)
QUALIFY value IS NOT NULL
