-- uses: economic_dashboard with earlier_loads as raw_observations
SELECT * FROM economic_dashboard
