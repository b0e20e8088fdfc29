-- uses: macro_indicators
SELECT economy_id, year(observation_date)::INT AS year, count(*) AS n_months,
       avg(fed_funds_rate) AS mean_policy_rate, avg(100 * cpi_yoy) AS mean_inflation,
       avg(real_fed_funds_rate) AS mean_real_rate,
       count(*) FILTER (round(real_fed_funds_rate, 8) > 0) AS months_restrictive,
       count(*) FILTER (round(100 * cpi_yoy, 8) > 2) AS months_above_target,
       count(*) FILTER (fed_funds_rate <= 0) AS months_at_zero,
       CASE WHEN months_restrictive > n_months / 2 THEN 'restrictive'
            WHEN months_restrictive < n_months / 2 THEN 'accommodative' ELSE 'mixed' END AS stance
FROM macro_indicators
WHERE isfinite(real_fed_funds_rate)
GROUP BY 1, 2
