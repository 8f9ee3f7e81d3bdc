-- Fifty grades with the highest mean kWh per tonne, given five samples.
SELECT g.grade, round_even(round_even(avg(e.kwh_per_ton) * 100, 6), 0) / 100 AS avg_energy_per_ton, count(*) AS sample_count
FROM heat_master h
JOIN grade_master g ON h.grade_id = g.grade_id
JOIN process_metrics e ON h.heat_no = e.heat_no
WHERE e.kwh_per_ton > 0 AND h.production_mt > 0
GROUP BY g.grade
HAVING count(*) >= 5
ORDER BY avg_energy_per_ton DESC, g.grade
LIMIT 50
