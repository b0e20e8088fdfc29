-- uses: monthly_values
WITH inverted AS (
    SELECT economy_id, month,
           month - to_months(row_number() OVER (PARTITION BY economy_id ORDER BY month)::INT) AS run
    FROM monthly_values
    WHERE indicator = 'yield_spread_10y2y' AND round(value, 10) < 0
), runs AS (
    SELECT economy_id, min(month) AS first_month, count(*)::INT AS n_months
    FROM inverted
    GROUP BY economy_id, run
)
SELECT runs.*, min(r.recession_start) AS recession_start,
       date_diff('month', first_month, min(r.recession_start))::INT AS lead_months,
       count(r.recession_start) > 0 AS followed
FROM runs
LEFT JOIN recession_periods r ON r.economy_id = runs.economy_id AND recession_start <= recession_end
    AND recession_start > first_month AND recession_start <= first_month + INTERVAL 24 MONTH
GROUP BY 1, 2, 3
