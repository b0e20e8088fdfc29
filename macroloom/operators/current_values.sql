-- uses: finite_observations
SELECT * FROM finite_observations
QUALIFY row_number() OVER (
    PARTITION BY series_id, date
    ORDER BY realtime_start DESC NULLS LAST, fetched_at DESC, value DESC NULLS LAST
) = 1
