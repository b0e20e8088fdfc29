-- uses: current_values
SELECT * FROM current_values
