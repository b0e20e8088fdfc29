WITH counts AS (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_observations))
               AS repeated_row,
           count(*) - count(DISTINCT (series_id, date)) AS repeated_date,
           count(*) FILTER (value IS NULL) AS null_value,
           count(*) FILTER (NOT isfinite(value)) AS non_finite_value,
           count(*) FILTER (realtime_start IS NULL) AS null_vintage,
           count(*) FILTER (realtime_end < realtime_start) AS reversed_interval,
           count(*) FILTER (o.frequency NOT IN ('d', 'm', 'q', 'a')) AS unknown_frequency,
           count(*) FILTER (CASE o.frequency
               WHEN 'd' THEN isodow(date) > 5
               WHEN 'm' THEN date != date_trunc('month', date)
               WHEN 'q' THEN date != date_trunc('quarter', date)
               WHEN 'a' THEN date != date_trunc('year', date)
           END) AS off_calendar,
           count(*) FILTER (r.category IS NULL) AS unregistered_series,
           count(*) FILTER (o.category != r.category OR o.frequency != r.frequency)
               AS registry_mismatch,
           (SELECT count(*) FROM series_registry ANTI JOIN raw_observations USING (series_id))
               AS series_without_rows
    FROM raw_observations o LEFT JOIN series_registry r USING (series_id)
)
SELECT check_name, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_failed)
