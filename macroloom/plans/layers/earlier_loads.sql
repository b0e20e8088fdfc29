SELECT * FROM raw_observations WHERE fetched_at < '2024-01-01 00:00:00+00'
