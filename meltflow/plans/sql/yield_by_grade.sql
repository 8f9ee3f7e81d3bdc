-- Mean per-pairing metal yield per heat grade, given three pairings.
SELECT h.grade,
       round_even(round_even(avg(h.production_mt / r.total_charge * 100) * 100, 6), 0) / 100 AS avg_yield_percentage,
       count(*) AS heat_count,
       sum(h.production_mt) AS total_production,
       sum(r.total_charge) AS total_input
FROM heat_master h JOIN raw_material_log r ON h.heat_no = r.heat_no
WHERE r.total_charge > 0 AND h.production_mt > 0
GROUP BY h.grade
HAVING count(*) >= 3
ORDER BY avg_yield_percentage DESC
