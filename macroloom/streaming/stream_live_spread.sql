-- uses: usable_quotes
WITH owned AS (SELECT * FROM usable_quotes JOIN series_registry USING (series_id))
SELECT a.event_id, a.economy_id, a.event_time, a.value AS treasury_10y,
       b.event_id AS partner_event_id, b.value AS treasury_2y, a.value - b.value AS spread
FROM owned a
LEFT JOIN owned b ON b.economy_id = a.economy_id AND b.indicator = 'treasury_2y'
    AND b.event_time BETWEEN a.event_time - INTERVAL 5 MINUTE AND a.event_time
WHERE a.indicator = 'treasury_10y'
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.event_time DESC, b.event_id DESC) = 1
