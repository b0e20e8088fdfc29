-- uses: response_documents
WITH texts AS (
    SELECT response_id, json_type(entry) AS kind, entry ->> 'date' AS date,
           entry ->> 'value' AS value, entry ->> 'realtime_start' AS realtime_start,
           entry ->> 'realtime_end' AS realtime_end
    FROM (SELECT response_id, unnest(entries) AS entry FROM response_documents)
)
SELECT *, len([
    text FOR text IN [date, realtime_start, realtime_end]
    IF text IS DISTINCT FROM strftime(try_cast(text AS DATE), '%Y-%m-%d')
        OR length(text) != 10 OR text < '0001'
]) > 0 AS has_bad_day
FROM texts
