-- uses: present_values, series_baselines
WITH scored AS (
    SELECT *, (value - mean) / deviation AS zscore,
           greatest(sign(zscore) * lag(zscore) OVER by_date,
                    sign(zscore) * lead(zscore) OVER by_date) AS echo
    FROM present_values JOIN series_baselines USING (series_id)
    WINDOW by_date AS (PARTITION BY series_id ORDER BY date)
), sound AS (
    SELECT * FROM scored WHERE abs(zscore) <= 4
), judged AS (
    SELECT s.*, coalesce(a.value, b.value) AS sound_value,
           [s.value / factor FOR factor IN [10, 100, 1000]] AS repairs
    FROM scored s
    ASOF LEFT JOIN sound a ON a.series_id = s.series_id AND a.date < s.date
    ASOF LEFT JOIN sound b ON b.series_id = s.series_id AND b.date > s.date
    WHERE abs(s.zscore) > 4
)
SELECT series_id, date, value, zscore, sound_value,
       [x FOR x IN repairs IF abs(x - sound_value) <= 0.25 * abs(sound_value)][1]
           AS suggested_value,
       CASE WHEN suggested_value IS NOT NULL THEN 'decimal_slip' WHEN echo > 2 THEN 'shock'
            ELSE 'spike' END AS kind
FROM judged
