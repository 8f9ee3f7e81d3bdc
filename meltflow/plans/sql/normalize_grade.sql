-- Canonical grade codes of capital letters and digits.
SELECT srno, CASE WHEN g = '' OR g = 'NAN' THEN NULL ELSE g END AS grade
FROM (SELECT srno, regexp_replace(upper(grade), '[^A-Z0-9]', '', 'g') AS g FROM heat_log)
