-- uses: accepted_observations
WITH figures AS (
    SELECT * FROM accepted_observations
    QUALIFY row_number() OVER (
        PARTITION BY response_id, date
        ORDER BY realtime_start DESC NULLS LAST, value DESC NULLS LAST
    ) = 1
), loads AS (
    SELECT response_id, series_id, count(*) AS n_dates,
           lag(response_id) OVER in_order AS previous_response_id,
           lag(count(*), 1, 0) OVER in_order AS n_previous
    FROM figures
    GROUP BY response_id, series_id, fetched_at
    WINDOW in_order AS (PARTITION BY series_id ORDER BY fetched_at, response_id)
)
SELECT loads.response_id, loads.series_id, previous_response_id,
       n_dates - count(a.date) AS n_added, n_previous - count(a.date) AS n_removed,
       count(a.date) FILTER (a.value IS DISTINCT FROM b.value) AS n_changed,
       CASE WHEN previous_response_id IS NULL THEN 'new' WHEN n_changed > 0 THEN 'revised'
            WHEN n_removed > 0 THEN 'truncated' WHEN n_added > 0 THEN 'appended'
            ELSE 'unchanged' END AS change_kind
FROM loads
JOIN figures b ON b.response_id = loads.response_id
LEFT JOIN figures a ON a.response_id = previous_response_id AND a.date = b.date
GROUP BY 1, 2, 3, n_dates, n_previous
