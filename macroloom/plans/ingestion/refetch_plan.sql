-- uses: response_verdicts
WITH last_attempts AS (
    SELECT v.series_id, reason, http_status
    FROM response_verdicts v JOIN api_responses USING (response_id)
    WHERE v.run_date = (SELECT max(run_date) FROM api_responses)
    QUALIFY row_number()
        OVER (PARTITION BY v.series_id ORDER BY v.fetched_at DESC, response_id DESC) = 1
), successes AS (
    SELECT series_id, max(run_date) AS last_good_run,
           ((SELECT max(run_date) FROM api_responses) - max(run_date))::INT AS days_behind
    FROM response_verdicts
    WHERE reason IS NULL
    GROUP BY series_id
)
SELECT series_id,
       CASE WHEN reason IS NULL THEN 'not_requested' WHEN http_status = 200 THEN reason
            WHEN http_status = 429 THEN 'throttled' WHEN http_status >= 500 THEN 'server_error'
            WHEN http_status IS NULL THEN 'timeout' ELSE 'refused' END AS cause,
       cause NOT IN ('refused', 'missing_field', 'bad_date', 'null_date') AS worth_retrying,
       last_good_run, days_behind
FROM series_registry
LEFT JOIN last_attempts USING (series_id)
LEFT JOIN successes USING (series_id)
WHERE days_behind IS DISTINCT FROM 0
