-- uses: accepted_observations
SELECT response_id AS owner, date, value FROM accepted_observations
