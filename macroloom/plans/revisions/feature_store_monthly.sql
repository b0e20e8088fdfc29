-- uses: known_values
WITH month_ends AS (
    SELECT economy_id,
           last_day(unnest(generate_series(DATE '2001-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)))
               AS as_of
    FROM (SELECT DISTINCT economy_id FROM series_registry)
), headlines AS (
    SELECT m.economy_id, as_of,
           arg_max(value, date) FILTER (indicator = 'unemployment_rate') AS unemployment_rate,
           max(date) FILTER (indicator = 'unemployment_rate') AS unemployment_date,
           arg_max(value, date) FILTER (indicator = 'nonfarm_payrolls') AS nonfarm_payrolls,
           arg_max(value, date) FILTER (indicator = 'cpi') AS cpi,
           max(date) FILTER (indicator = 'cpi') AS cpi_date,
           arg_max(value, date) FILTER (indicator = 'fed_funds_rate') AS fed_funds_rate,
           arg_max(value, date) FILTER (indicator = 'treasury_10y') AS treasury_10y
    FROM month_ends m
    LEFT JOIN known_values k
      ON k.economy_id = m.economy_id AND known_from <= as_of AND as_of < replaced_on
    GROUP BY ALL
)
SELECT h.economy_id, as_of, unemployment_rate, unemployment_date, nonfarm_payrolls, cpi,
       if(value > 0, cpi / value - 1, NULL) AS cpi_yoy, fed_funds_rate, treasury_10y
FROM headlines h
LEFT JOIN known_values k
  ON k.economy_id = h.economy_id AND indicator = 'cpi' AND date = cpi_date - INTERVAL 1 YEAR
 AND known_from <= as_of AND as_of < replaced_on
