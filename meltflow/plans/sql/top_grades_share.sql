-- Share of each of the eight largest grades within the eight-grade total.
WITH top AS (
    SELECT grade, coalesce(sum(production_mt), 0) AS total_production_mt FROM heat_master WHERE grade IS NOT NULL
    GROUP BY grade ORDER BY total_production_mt DESC, grade LIMIT 8
)
SELECT grade, total_production_mt,
       round_even(round_even(total_production_mt / (SELECT sum(total_production_mt) FROM top) * 100 * 10, 6), 0) / 10 AS share_percentage
FROM top
