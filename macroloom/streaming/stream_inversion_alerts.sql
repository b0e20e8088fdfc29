-- uses: usable_quotes
WITH crossings AS (
    SELECT * FROM usable_quotes JOIN series_registry USING (series_id)
    WHERE indicator = 'yield_spread_10y2y'
    QUALIFY (value < 0)
        != lag(value < 0, 1, false) OVER (PARTITION BY series_id ORDER BY event_time, event_id)
)
SELECT event_id, economy_id, event_time, value, if(value < 0, 'inverted', 'normalized') AS alert,
       (epoch_us(event_time) - lag(epoch_us(event_time))
           OVER (PARTITION BY series_id ORDER BY event_time, event_id)) // 1000000
           AS seconds_since_last
FROM crossings
