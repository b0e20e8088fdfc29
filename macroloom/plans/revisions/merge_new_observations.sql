-- uses: current_values, landed_values
WITH judged AS (
    SELECT series_id, date, a, b, CASE
        WHEN a.fetched_at IS NULL THEN 'inserted'
        WHEN b.fetched_at IS NULL THEN 'untouched'
        WHEN coalesce(b.realtime_start, '-infinity'::DATE) < a.realtime_start THEN 'outdated'
        WHEN a.value IS NOT DISTINCT FROM b.value THEN 'confirmed'
        ELSE 'revised'
    END AS action, action IN ('untouched', 'outdated') AS stays
    FROM current_values a FULL JOIN landed_values b USING (series_id, date)
)
SELECT series_id, date, if(stays, a.value, b.value) AS value,
       if(stays, a.realtime_start, b.realtime_start) AS realtime_start, action
FROM judged
