-- uses: monthly_values
WITH quarters AS (
    SELECT economy_id, date_trunc('quarter', month) AS quarter, avg(value) AS quarter_value
    FROM monthly_values
    WHERE indicator = 'real_gdp'
    GROUP BY ALL
), months AS (
    SELECT *, (quarter + to_months(unnest([0, 1, 2])))::DATE AS month FROM quarters
), payrolls AS (
    SELECT * FROM monthly_values WHERE indicator = 'nonfarm_payrolls' AND value > 0
)
SELECT economy_id, month, quarter_value,
       quarter_value * if(count(value) OVER own = 3, value / avg(value) OVER own, 1)
           AS monthly_output,
       if(count(value) OVER own = 3, 'payrolls', 'flat') AS method
FROM months LEFT JOIN payrolls USING (economy_id, month)
WINDOW own AS (PARTITION BY economy_id, quarter)
