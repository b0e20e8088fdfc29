-- DuckDB also reads trailing commas and bare NaN or Infinity, which are not JSON.
WITH documents AS (
    SELECT * EXCLUDE (body, metadata_body),
           if(json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
              ), body, NULL) AS document
    FROM api_responses
)
SELECT * EXCLUDE (document), json_type(document) AS kind,
       coalesce(json_type(document, '$.observations'), 'NULL') AS observations_kind,
       coalesce(json_extract(document, '$.observations[*]'), []) AS entries
FROM documents
