-- uses: present_values
SELECT economy_id, date_trunc('month', date)::DATE AS month, count(*) AS n_values,
       round(avg(value) FILTER (indicator = 'treasury_10y'), 10) AS treasury_10y_avg,
       round(avg(value) FILTER (indicator = 'treasury_2y'), 10) AS treasury_2y_avg,
       round(avg(value) FILTER (indicator = 'yield_spread_10y2y'), 10) AS yield_spread_10y2y_avg,
       coalesce(yield_spread_10y2y_avg < 0, false) AS yield_curve_inverted
FROM present_values JOIN series_registry USING (series_id)
WHERE indicator IN ('treasury_10y', 'treasury_2y', 'yield_spread_10y2y')
GROUP BY 1, 2
