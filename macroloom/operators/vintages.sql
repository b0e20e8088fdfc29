-- uses: finite_observations
SELECT * FROM finite_observations
WHERE realtime_start IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY series_id, date, realtime_start ORDER BY fetched_at DESC) = 1
