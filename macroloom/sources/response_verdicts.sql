-- uses: response_documents, response_entries
WITH faults AS (
    SELECT response_id, bool_or(kind IS DISTINCT FROM 'OBJECT') AS has_other_kinds,
           list_filter([
               if(count(date) = 0, 'date', NULL),
               if(count(realtime_end) = 0, 'realtime_end', NULL),
               if(count(realtime_start) = 0, 'realtime_start', NULL),
               if(count(value) = 0, 'value', NULL)
           ], lambda name: name IS NOT NULL) AS absent,
           count(*) FILTER (has_bad_day) AS n_bad_days,
           count(*) FILTER (date IS NULL) AS n_null_dates
    FROM response_entries
    GROUP BY response_id
)
SELECT response_id, series_id, run_date, fetched_at, category, frequency,
       absent, n_bad_days, n_null_dates,
       CASE WHEN category IS NULL THEN 'unregistered'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN kind IS DISTINCT FROM 'OBJECT' OR observations_kind NOT IN ('NULL', 'ARRAY')
                 OR has_other_kinds THEN 'malformed'
            WHEN len(absent) > 0 THEN 'missing_field'
            WHEN n_bad_days > 0 THEN 'bad_date'
            WHEN n_null_dates > 0 THEN 'null_date'
       END AS reason
FROM response_documents
LEFT JOIN faults USING (response_id)
LEFT JOIN series_registry USING (series_id)
