-- Fifty grades with the least heat-to-heat production variation.
WITH s AS (
    SELECT g.grade, count(*) AS total_heats, avg(h.production_mt) AS mu, stddev_pop(h.production_mt) AS sd
    FROM heat_master h JOIN grade_master g ON h.grade_id = g.grade_id
    WHERE h.production_mt > 0
    GROUP BY g.grade
)
SELECT grade, total_heats,
       round_even(round_even(mu * 100, 6), 0) / 100 AS avg_production,
       round_even(round_even(sd * 100, 6), 0) / 100 AS std_production,
       round_even(round_even(sd / NULLIF(mu, 0) * 100 * 100, 6), 0) / 100 AS production_variation_percent
FROM s
WHERE total_heats >= 10 AND sd / NULLIF(mu, 0) * 100 < 30
ORDER BY production_variation_percent, grade
LIMIT 50
