-- uses: response_verdicts, ingest_revision_log
WITH kept AS (
    SELECT * FROM ingest_revision_log
    WHERE n_rows > 0
    QUALIFY row_number()
        OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT series_id, count(*) AS n_responses, count(reason) AS n_rejected,
       kept.response_id AS stored_response_id, coalesce(n_rows, 0) AS n_rows,
       current_hash AS content_hash
FROM response_verdicts LEFT JOIN kept USING (series_id)
GROUP BY ALL
