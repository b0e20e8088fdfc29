SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM raw_observations
