-- uses: current_values
WITH seen AS (
    SELECT series_id, date, value, unnest(CASE lower(trim(access_level, ' '))
        WHEN 'public' THEN ['public', 'research', 'internal']
        WHEN 'research' THEN ['research', 'internal']
        ELSE ['internal']
    END) AS audience
    FROM current_values LEFT JOIN series_registry USING (series_id)
)
SELECT audience, series_id, count(*) AS n_rows, count(value) AS n_values, max(date) AS last_date
FROM seen
GROUP BY ALL
