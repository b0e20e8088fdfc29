-- uses: response_entries, response_verdicts
WITH typed AS (
    SELECT response_id, series_id, try_cast(date AS DATE) AS date,
           try_cast(regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
               AS DOUBLE) AS value,
           try_cast(realtime_start AS DATE) AS realtime_start,
           try_cast(nullif(realtime_end, '9999-12-31') AS DATE) AS realtime_end,
           category, frequency, fetched_at
    FROM response_entries JOIN response_verdicts USING (response_id)
    WHERE reason IS NULL
)
SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM typed WHERE date >= '2000-01-01'
