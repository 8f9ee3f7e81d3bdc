-- The fifteen sections with the highest mean heat production.
SELECT g.section, avg(h.production_mt) AS avg_production_mt
FROM heat_master h LEFT JOIN grade_master g ON h.grade_id = g.grade_id
WHERE g.section IS NOT NULL
GROUP BY g.section HAVING count(h.production_mt) > 0
ORDER BY avg_production_mt DESC, g.section LIMIT 15
