-- uses: earlier_dashboard, economic_dashboard
WITH compared AS (
    SELECT economy_id, observation_date,
           CASE WHEN a.year_month IS NULL THEN 'inserted' WHEN b.year_month IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           [
               name FOR name IN [
                   'business_cycle_phase', 'cpi_yoy_pct', 'fed_funds_rate', 'inflation_trend',
                   'labor_market_trend', 'nonfarm_payrolls', 'unemployment_rate',
                   'yield_curve_inverted', 'yield_spread_10y2y'
               ]
               IF a.year_month = b.year_month
                  AND (to_json(a) ->> name) IS DISTINCT FROM (to_json(b) ->> name)
           ] AS changed_columns,
           a.business_cycle_phase AS old_phase, b.business_cycle_phase AS new_phase
    FROM earlier_dashboard a FULL JOIN economic_dashboard b USING (economy_id, observation_date)
)
SELECT * FROM compared WHERE change_type != 'updated' OR len(changed_columns) > 0
