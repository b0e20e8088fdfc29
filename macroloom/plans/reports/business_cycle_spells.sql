-- uses: economic_dashboard
WITH numbered AS (
    SELECT economy_id, observation_date AS date, business_cycle_phase AS phase, unemployment_rate,
           row_number() OVER (PARTITION BY economy_id ORDER BY date)
               - row_number() OVER (PARTITION BY economy_id, phase ORDER BY date) AS spell
    FROM economic_dashboard
)
SELECT economy_id, min(date) AS spell_start, max(date) AS spell_end, phase, count(*) AS n_rows,
       lead(phase) OVER (PARTITION BY economy_id ORDER BY min(date)) AS next_phase,
       round(arg_max(unemployment_rate, date) - arg_min(unemployment_rate, date), 6)
           AS unemployment_change
FROM numbered
GROUP BY economy_id, phase, spell
