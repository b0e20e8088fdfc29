-- uses: response_verdicts
SELECT response_id, series_id, run_date, reason,
       if(reason = 'missing_field', absent, NULL) AS missing_fields,
       CASE reason WHEN 'bad_date' THEN n_bad_days WHEN 'null_date' THEN n_null_dates END AS n_bad
FROM response_verdicts
WHERE reason IS NOT NULL
