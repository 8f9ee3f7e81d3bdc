-- The fifteen grades with the most heats.
SELECT grade, count(*) AS heat_count FROM heat_master WHERE grade IS NOT NULL
GROUP BY grade ORDER BY heat_count DESC, grade LIMIT 15
