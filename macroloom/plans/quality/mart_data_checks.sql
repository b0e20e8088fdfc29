-- uses: economic_dashboard
WITH per_economy AS (
    SELECT economy_id, count(*) - count(DISTINCT observation_date) AS repeated_key,
           count(*) FILTER (day(observation_date) > 1) AS off_month_start,
           count(*) - count(unemployment_rate) AS no_unemployment,
           count(*) FILTER (unemployment_rate NOT BETWEEN 0 AND 100) AS unemployment_out_of_range,
           count(*) FILTER (list_min([nonfarm_payrolls, m2_money_supply, cpi, core_cpi, pce]) <= 0)
               AS non_positive_level,
           count(*) FILTER (NOT isfinite(real_fed_funds_rate) OR NOT isfinite(inflation_3m_avg))
               AS non_finite_rate,
           count(*) FILTER (
               round(abs(treasury_10y_avg - treasury_2y_avg - yield_spread_10y2y), 6) > 0.1
           ) AS spread_disagrees,
           count(*) FILTER (yield_curve_inverted AND yield_spread_10y2y = 0)
               AS inversion_not_visible,
           date_diff('month', min(observation_date), max(observation_date)) + 1
               - count(DISTINCT year_month) AS missing_month
    FROM economic_dashboard
    GROUP BY economy_id
), counts AS (
    SELECT coalesce(sum(COLUMNS(* EXCLUDE (economy_id))), 0)::BIGINT FROM per_economy
)
SELECT check_name, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_failed)
