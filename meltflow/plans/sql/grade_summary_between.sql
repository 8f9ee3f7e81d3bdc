-- Heats and production per grade from 2023-09-01 00:00 to 2023-09-10 00:00.
SELECT g.grade, count(*) AS total_heats, sum(h.production_mt) AS total_production,
       round_even(round_even(avg(h.production_mt) * 100, 6), 0) / 100 AS avg_production_per_heat
FROM heat_master h JOIN grade_master g ON h.grade_id = g.grade_id
WHERE h.heat_ts BETWEEN TIMESTAMP '2023-09-01 00:00:00' AND TIMESTAMP '2023-09-10 00:00:00'
  AND h.production_mt > 0
GROUP BY g.grade
HAVING count(*) >= 3
ORDER BY total_production DESC, g.grade
