-- uses: present_values
SELECT series_id, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS n_values,
       round(avg(value), 10) AS mean_value, round(sum(value), 10) AS sum_value,
       min(value) AS min_value, max(value) AS max_value,
       arg_max(value, date) AS end_value, max(date) AS end_date
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM present_values)
GROUP BY ALL
