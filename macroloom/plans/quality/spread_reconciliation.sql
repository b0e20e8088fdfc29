-- uses: present_values
WITH yields AS (
    SELECT economy_id, date, max(value) FILTER (indicator = 'treasury_10y') AS treasury_10y,
           max(value) FILTER (indicator = 'treasury_2y') AS treasury_2y,
           max(value) FILTER (indicator = 'yield_spread_10y2y') AS published_spread
    FROM present_values JOIN series_registry USING (series_id)
    GROUP BY ALL
)
SELECT *, round(treasury_10y - treasury_2y - published_spread, 6) AS difference,
       if(published_spread IS NULL, 'missing', 'mismatch') AS fault
FROM yields
WHERE treasury_10y IS NOT NULL AND treasury_2y IS NOT NULL
  AND (published_spread IS NULL OR abs(difference) > 0.015)
