-- Canonical grade codes with Unknown where none can be read.
SELECT srno, coalesce(CASE WHEN g = '' OR g = 'NAN' THEN NULL ELSE g END, 'Unknown') AS grade
FROM (SELECT srno, regexp_replace(upper(grade), '[^A-Z0-9]', '', 'g') AS g FROM heat_log)
