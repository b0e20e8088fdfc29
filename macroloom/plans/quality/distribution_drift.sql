-- uses: present_values
WITH changes AS (
    SELECT series_id, year(date) >= 2020 AS recent,
           round(value - lag(value) OVER (PARTITION BY series_id ORDER BY date), 6) AS change
    FROM present_values
    QUALIFY change IS NOT NULL AND year(date) BETWEEN 2015 AND 2024
), sizes AS (
    SELECT series_id, count(*) FILTER (NOT recent) AS n_baseline,
           count(*) FILTER (recent) AS n_recent
    FROM changes
    GROUP BY series_id
    HAVING n_baseline >= 12 AND n_recent >= 12
), shares AS (
    SELECT sizes.*, count(*) FILTER (recent) OVER up_to / n_recent
                        - count(*) FILTER (NOT recent) OVER up_to / n_baseline AS gap
    FROM changes JOIN sizes USING (series_id)
    WINDOW up_to AS (PARTITION BY series_id ORDER BY change)
)
SELECT series_id, n_baseline, n_recent, max(abs(gap)) AS distance,
       distance > 1.358 * sqrt(1 / n_baseline + 1 / n_recent) AS drifted
FROM shares
GROUP BY series_id, n_baseline, n_recent
