-- uses: current_values with ingest_observations as raw_observations
SELECT * FROM current_values
