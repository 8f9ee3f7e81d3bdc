-- The ten largest grades plus one row for all other grades.
WITH totals AS (
    SELECT grade, coalesce(sum(production_mt), 0) AS total_production_mt FROM heat_master WHERE grade IS NOT NULL GROUP BY grade
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_production_mt DESC, grade) AS rn FROM totals
)
SELECT grade, total_production_mt FROM ranked WHERE rn <= 10
UNION ALL
SELECT 'OTHERS', coalesce(sum(total_production_mt), 0) FROM ranked WHERE rn > 10
