WITH schedule AS (
    SELECT * FROM release_calendar
    QUALIFY row_number() OVER (
        PARTITION BY release_id, period_start
        ORDER BY announced_at DESC, scheduled_date DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT series_id, min(date) AS first_date FROM raw_observations GROUP BY series_id
), published AS (
    SELECT series_id, date AS period_start, min(realtime_start) AS published_on
    FROM raw_observations
    WHERE realtime_start <= '2024-12-31'
    GROUP BY ALL
)
SELECT series_id, period_start, release_id, scheduled_date, published_on
FROM series_registry
JOIN starts USING (series_id)
JOIN schedule USING (release_id)
LEFT JOIN published USING (series_id, period_start)
WHERE scheduled_date <= '2024-12-31' AND period_start >= first_date
