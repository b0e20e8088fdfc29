-- uses: owed_figures
SELECT *, if(published_on IS NULL, 'missing', 'late') AS status,
       (coalesce(published_on, DATE '2024-12-31') - scheduled_date)::INT AS days_late
FROM owed_figures
WHERE published_on IS NULL OR published_on > scheduled_date
