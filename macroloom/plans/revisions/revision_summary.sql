-- uses: finite_observations, current_values
WITH earlier AS (
    SELECT * FROM finite_observations
    WHERE fetched_at < '2022-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY series_id, date ORDER BY realtime_start DESC NULLS LAST, fetched_at DESC
    ) = 1
), compared AS (
    SELECT series_id, date, earlier.value AS value_prior, now.value AS value_current,
           abs(now.value - earlier.value) AS absolute_change, earlier.fetched_at
    FROM current_values now LEFT JOIN earlier USING (series_id, date)
)
SELECT series_id, count(*) FILTER (absolute_change > 0) AS revision_count,
       if(count(fetched_at) > 0, coalesce(max(absolute_change), 0), NULL) AS max_absolute_change,
       coalesce(list(struct_pack(date, value_prior, value_current, absolute_change) ORDER BY date)
           FILTER (absolute_change > 0), [])[:10] AS details
FROM compared
GROUP BY series_id
