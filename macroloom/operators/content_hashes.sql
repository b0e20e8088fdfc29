-- Hashes the table hashed_values (owner, date, value), writing out any exponent as zeros.
WITH parts AS (
    SELECT *, value::VARCHAR AS text, if(value < 0, '-', '') AS sign,
           regexp_replace(split_part(text, 'e', 1), '\D', '', 'g') AS digits,
           try_cast(split_part(text, 'e', 2) AS INT) AS exponent
    FROM hashed_values
), lines AS (
    SELECT owner, date, value, concat(date, ',', CASE
        WHEN exponent IS NULL THEN text
        WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
        ELSE sign || rpad(digits, exponent + 1, '0') || '.0'
    END, chr(10)) AS line
    FROM parts
)
SELECT owner, count(*) AS n_rows,
       sha256('date,value' || chr(10) || string_agg(line, '' ORDER BY date, value NULLS FIRST))
           AS content_hash
FROM lines
GROUP BY owner
