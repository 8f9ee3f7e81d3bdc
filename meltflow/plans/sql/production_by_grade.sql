-- Total production per grade name, literal heat-to-grade join.
SELECT g.grade, round_even(round_even(sum(h.production_mt) * 100, 6), 0) / 100 AS total_production_mt
FROM heat_master h JOIN grade_master g ON h.grade_id = g.grade_id
GROUP BY g.grade
ORDER BY total_production_mt DESC NULLS LAST, g.grade
