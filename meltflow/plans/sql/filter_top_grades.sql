-- All heat records of the ten grades with the highest total production.
WITH top AS (
    SELECT grade FROM heat_master WHERE grade IS NOT NULL
    GROUP BY grade ORDER BY coalesce(sum(production_mt), 0) DESC, grade LIMIT 10
)
SELECT h.* FROM heat_master h WHERE h.grade IN (SELECT grade FROM top)
