-- uses: accepted_observations
SELECT * EXCLUDE (response_id) FROM accepted_observations
QUALIFY rank() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) = 1
