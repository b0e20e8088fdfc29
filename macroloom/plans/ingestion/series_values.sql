-- uses: current_values
SELECT series_id AS owner, date, value FROM current_values
