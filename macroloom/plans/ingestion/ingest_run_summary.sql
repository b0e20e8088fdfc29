-- uses: response_verdicts, ingest_revision_log
SELECT run_date, count(*) AS n_responses, count(reason) AS n_rejected,
       (SELECT count(*) FROM series_registry) AS n_registered,
       count(DISTINCT series_id) FILTER (reason IS NULL) AS n_succeeded,
       count(DISTINCT series_id) FILTER (category IS NOT NULL) - n_succeeded AS n_failed,
       (SELECT count(*) FROM series_registry) - n_succeeded - n_failed AS n_missing,
       count(DISTINCT series_id) FILTER (revision_detected) AS n_revised
FROM response_verdicts LEFT JOIN ingest_revision_log USING (response_id, series_id)
GROUP BY run_date
