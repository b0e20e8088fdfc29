-- uses: economic_dashboard with ingest_observations as raw_observations
SELECT * FROM economic_dashboard
