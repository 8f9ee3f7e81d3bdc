-- The twenty grades with the largest total production.
SELECT grade, coalesce(sum(production_mt), 0) AS total_production_mt FROM heat_master WHERE grade IS NOT NULL
GROUP BY grade ORDER BY total_production_mt DESC, grade LIMIT 20
