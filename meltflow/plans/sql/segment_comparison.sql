-- Heats, output and energy per market segment.
WITH pairs AS (
    SELECT CASE WHEN upper(g.grade) LIKE '%AUTO%' THEN 'Automotive'
                WHEN upper(g.grade) LIKE '%CONST%' THEN 'Construction'
                WHEN upper(g.grade) LIKE '%IND%' THEN 'Industrial'
                ELSE 'Other' END AS segment,
           h.production_mt, e.kwh_per_ton
    FROM heat_master h
    JOIN grade_master g ON h.grade_id = g.grade_id
    LEFT JOIN process_metrics e ON h.heat_no = e.heat_no
    WHERE h.production_mt > 0 AND e.kwh_per_ton > 0
)
SELECT segment, count(*) AS total_heats,
       round_even(round_even(sum(production_mt) * 100, 6), 0) / 100 AS total_production,
       round_even(round_even(avg(production_mt) * 100, 6), 0) / 100 AS avg_production_per_heat,
       round_even(round_even(avg(kwh_per_ton) * 100, 6), 0) / 100 AS avg_energy_per_ton
FROM pairs
GROUP BY segment
HAVING count(*) >= 5
ORDER BY total_production DESC, segment
LIMIT 50
