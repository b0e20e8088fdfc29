-- uses: present_values
WITH newest AS (
    SELECT series_id, max(date) AS last_date, arg_max(value, date) AS last_value,
           ((SELECT make_timestamp(epoch_us(max(fetched_at)))::DATE FROM raw_observations)
               - max(date))::INT AS age_days
    FROM present_values
    GROUP BY series_id
), fetches AS (
    SELECT series_id, max(fetched_at) AS last_fetched_at FROM raw_observations GROUP BY series_id
)
SELECT series_id, frequency, last_date, last_value, age_days, last_fetched_at,
       CASE WHEN last_date IS NULL THEN 'no_data'
            WHEN age_days > CASE frequency WHEN 'd' THEN 7 WHEN 'w' THEN 21 WHEN 'q' THEN 280
                                           WHEN 'a' THEN 1000 ELSE 125 END THEN 'stale'
            ELSE 'fresh' END AS status
FROM series_registry LEFT JOIN newest USING (series_id) LEFT JOIN fetches USING (series_id)
