WITH finite AS (
    SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM raw_observations
), earlier AS (
    FROM finite WHERE fetched_at < TIMESTAMPTZ '2024-12-20 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date ORDER BY realtime_start DESC NULLS LAST, fetched_at DESC
    ) = 1
), exported AS (
    FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date ORDER BY realtime_start DESC NULLS LAST, fetched_at DESC
    ) = 1
)
SELECT exported.category, year(exported.date)::INT AS year,
       count(DISTINCT exported.series_id) AS n_series, count(*) AS n_rows,
       count(exported.value) AS n_values,
       count(*) FILTER (exported IS DISTINCT FROM earlier) AS n_changed, n_changed > 0 AS rewritten
FROM exported LEFT JOIN earlier
    ON exported.series_id = earlier.series_id AND exported.date = earlier.date
GROUP BY 1, 2
