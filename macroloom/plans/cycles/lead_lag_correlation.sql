-- uses: monthly_values, yearly_changes
WITH spreads AS (
    SELECT economy_id, month, value AS spread, unnest(range(25))::INT AS lead_months
    FROM monthly_values
    WHERE indicator = 'yield_spread_10y2y'
)
SELECT s.economy_id, lead_months, count(*) AS n_pairs, corr(spread, ratio - 1) AS correlation,
       row_number() OVER (
           PARTITION BY s.economy_id ORDER BY round(correlation, 9) DESC, lead_months
       ) = 1 AS is_best
FROM spreads s
JOIN yearly_changes y ON y.economy_id = s.economy_id AND y.month = s.month + to_months(lead_months)
WHERE indicator = 'nonfarm_payrolls' AND ratio IS NOT NULL
GROUP BY s.economy_id, lead_months
HAVING count(*) >= 36 AND max(spread) - min(spread) > 1e-10 AND max(ratio) - min(ratio) > 1e-10
