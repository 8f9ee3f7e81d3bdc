-- Mean kWh per tonne over every (metric record, heat) pair of a grade.
SELECT g.grade, round_even(round_even(avg(e.kwh_per_ton) * 100, 6), 0) / 100 AS avg_energy_per_ton
FROM process_metrics e
JOIN heat_master h ON e.heat_no = h.heat_no
JOIN grade_master g ON h.grade_id = g.grade_id
WHERE e.kwh_per_ton > 0
GROUP BY g.grade
ORDER BY avg_energy_per_ton
