-- uses: vintages
WITH months AS (
    SELECT series_id, date, (date - INTERVAL 1 MONTH)::DATE AS previous_date,
           min(realtime_start) FILTER (value IS NOT NULL) AS released_on,
           arg_min(value, realtime_start) AS first_value,
           arg_max_null(value, realtime_start) AS latest_value
    FROM vintages JOIN series_registry r USING (series_id)
    WHERE r.frequency = 'm' AND day(date) = 1
    GROUP BY ALL
)
SELECT now.series_id, now.date, now.released_on,
       if(known.value > 0, now.first_value / known.value - 1, NULL) AS first_growth,
       if(ago.latest_value > 0, now.latest_value / ago.latest_value - 1, NULL) AS latest_growth,
       coalesce(sign(first_growth) * sign(latest_growth) = -1, false) AS sign_flipped
FROM months now
LEFT JOIN months ago ON ago.series_id = now.series_id AND ago.date = now.previous_date
ASOF LEFT JOIN vintages known ON known.series_id = now.series_id
    AND known.date = now.previous_date AND known.realtime_start <= now.released_on
WHERE now.released_on IS NOT NULL
