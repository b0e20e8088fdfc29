-- uses: expected_dates
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS place FROM expected_dates
), absent AS (
    SELECT *, place - row_number() OVER (PARTITION BY series_id ORDER BY date) AS run
    FROM numbered ANTI JOIN raw_observations USING (series_id, date)
)
SELECT series_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_missing, frequency
FROM absent
GROUP BY series_id, frequency, run
