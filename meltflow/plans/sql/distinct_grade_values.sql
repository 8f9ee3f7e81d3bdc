-- Distinct raw grade texts with their row counts.
SELECT grade AS value, count(*) AS row_count FROM heat_log GROUP BY grade
