-- The ten sections with the most heats.
SELECT g.section, count(*) AS heat_count
FROM heat_master h LEFT JOIN grade_master g ON h.grade_id = g.grade_id
WHERE g.section IS NOT NULL
GROUP BY g.section ORDER BY heat_count DESC, g.section LIMIT 10
