-- uses: current_values
SELECT series_id, date, value FROM current_values WHERE value IS NOT NULL
