-- uses: response_verdicts, content_hashes with response_values as hashed_values
SELECT response_id, series_id, fetched_at, coalesce(n_rows, 0) AS n_rows,
       lag(content_hash IGNORE NULLS)
           OVER (PARTITION BY series_id ORDER BY fetched_at, response_id) AS prior_hash,
       coalesce(content_hash, '') AS current_hash,
       coalesce(prior_hash != current_hash, false) AS revision_detected
FROM response_verdicts LEFT JOIN content_hashes ON owner = response_id
WHERE reason IS NULL
