-- uses: yearly_changes
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY round(change, 6) DESC, economy_id)::INT
           AS position,
       economy_id, economy_name, value AS unemployment_rate, round(change, 6) AS rise,
       count(*) OVER (PARTITION BY month) AS n_ranked
FROM yearly_changes LEFT JOIN economies USING (economy_id)
WHERE indicator = 'unemployment_rate'
QUALIFY position <= 10
