-- uses: known_values
SELECT loan_id, loans.economy_id, originated_on,
       arg_max(value, date) FILTER (indicator = 'unemployment_rate') AS unemployment_rate,
       max(date) FILTER (indicator = 'unemployment_rate') AS unemployment_date,
       arg_max(value, date) FILTER (indicator = 'fed_funds_rate') AS fed_funds_rate,
       max(date) FILTER (indicator = 'fed_funds_rate') AS fed_funds_date,
       arg_max(value, date) FILTER (indicator = 'treasury_10y') AS treasury_10y,
       max(date) FILTER (indicator = 'treasury_10y') AS treasury_date
FROM loans
LEFT JOIN known_values k
  ON k.economy_id = loans.economy_id AND known_from < originated_on AND originated_on <= replaced_on
 AND indicator IN ('unemployment_rate', 'fed_funds_rate', 'treasury_10y')
GROUP BY ALL
