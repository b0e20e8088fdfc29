WITH entries AS (
    SELECT series_id,
           json_extract(if(json_valid(metadata_body), metadata_body, NULL), '$.seriess[0]') AS entry
    FROM api_responses
    WHERE json_type(entry) = 'OBJECT'
    QUALIFY row_number()
        OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT series_id, description, category, frequency, entry IS NOT NULL AS has_metadata,
       entry ->> 'title' AS title, entry ->> 'frequency_short' AS frequency_short,
       entry ->> 'seasonal_adjustment_short' AS seasonal_adjustment_short,
       entry ->> 'notes' AS notes,
       if(json_type(entry, '$.popularity') LIKE '%BIGINT',
          try_cast(entry ->> 'popularity' AS INT), NULL) AS popularity,
       try_cast(regexp_extract(entry ->> 'last_updated', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d$')
           AS TIMESTAMPTZ) AS last_updated
FROM series_registry LEFT JOIN entries USING (series_id)
