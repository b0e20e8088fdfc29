-- uses: clean_observations
SELECT *, series_id IN (
    SELECT series_id FROM raw_observations WHERE fetched_at >= '2024-12-20 00:00:00+00'
) AS refreshed
FROM clean_observations
