-- uses: report_extract
SELECT economy_id, count(*) AS n_rows, min(observation_date) AS first_date,
       max(observation_date) AS last_date, count(*) FILTER (in_recession) AS recession_rows,
       list(struct_pack(
           observation_date, in_recession, unemployment_rate, cpi_yoy_pct, fed_funds_rate,
           yield_spread_10y2y
       ) ORDER BY observation_date)[greatest(n_rows - 2, 1):] AS latest
FROM report_extract
GROUP BY economy_id
