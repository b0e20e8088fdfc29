-- uses: present_values
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY series_id) AS n_all,
           row_number() OVER (PARTITION BY series_id ORDER BY date) AS place,
           place - row_number() OVER (PARTITION BY series_id, value ORDER BY date) AS run
    FROM present_values
)
SELECT series_id, min(date) AS run_start, max(date) AS run_end, count(*) AS n_values, value,
       max(place) = n_all AS is_ongoing, count(*) = n_all AS whole_series
FROM numbered
GROUP BY series_id, value, run, n_all
HAVING count(*) >= 6
