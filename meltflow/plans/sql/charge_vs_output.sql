-- Total output over total charge per grade.
SELECT g.grade, sum(r.total_charge) AS total_charge_input, sum(h.production_mt) AS total_production_output,
       round_even(round_even(sum(h.production_mt) / NULLIF(sum(r.total_charge), 0) * 100 * 100, 6), 0) / 100
           AS yield_efficiency_percentage
FROM heat_master h
JOIN raw_material_log r ON h.heat_no = r.heat_no
JOIN grade_master g ON h.grade_id = g.grade_id
WHERE r.total_charge > 0 AND h.production_mt > 0
GROUP BY g.grade
ORDER BY yield_efficiency_percentage DESC
