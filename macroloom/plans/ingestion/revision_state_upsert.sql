-- uses: ingest_revision_log
WITH hashes AS (
    SELECT log.*, run_date = (SELECT max(run_date) FROM api_responses) AS is_new
    FROM ingest_revision_log log JOIN api_responses USING (response_id)
    WHERE n_rows > 0
), sides AS (
    SELECT series_id,
           last(current_hash ORDER BY fetched_at, response_id) FILTER (NOT is_new) AS stored,
           last(current_hash ORDER BY fetched_at, response_id) FILTER (is_new) AS offered
    FROM hashes
    GROUP BY series_id
)
SELECT series_id, stored AS prior_hash, coalesce(offered, stored) AS content_hash,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'kept'
            WHEN stored = offered THEN 'unchanged' ELSE 'updated' END AS action
FROM sides
