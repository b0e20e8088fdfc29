-- uses: monthly_values
WITH members AS (
    SELECT * FROM monthly_values JOIN economies USING (economy_id) WHERE district_id IS NOT NULL
), rates AS (
    SELECT district_id, month, count(*) AS n_economies,
           sum(value * population) FILTER (population > 0) / sum(population) FILTER (population > 0)
               AS unemployment_rate,
           min(value) AS lowest_rate, max(value) AS highest_rate,
           first(economy_id ORDER BY value DESC, economy_id) AS highest_economy_id
    FROM members
    WHERE indicator = 'unemployment_rate'
    GROUP BY ALL
), payrolls AS (
    SELECT district_id, month, sum(value) AS total_payrolls
    FROM members
    WHERE indicator = 'nonfarm_payrolls'
    GROUP BY ALL
)
SELECT * FROM rates LEFT JOIN payrolls USING (district_id, month)
