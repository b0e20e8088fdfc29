-- uses: vintages
WITH starts AS (
    SELECT * FROM vintages
    WINDOW published AS (PARTITION BY series_id, date ORDER BY realtime_start)
    QUALIFY row_number() OVER published = 1 OR value IS DISTINCT FROM lag(value) OVER published
)
SELECT series_id, date, row_number() OVER in_order::INT AS version, value,
       realtime_start AS valid_from, lead(realtime_start) OVER in_order - 1 AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY series_id, date ORDER BY realtime_start)
