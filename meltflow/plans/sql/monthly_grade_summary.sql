-- Monthly production, profit, energy, yield and cycle time per price group.
SELECT g.grade, g.section AS product_category,
       CAST(year(h.heat_ts) AS INTEGER) AS year, CAST(month(h.heat_ts) AS INTEGER) AS month,
       count(*) AS heat_count,
       sum(h.production_mt) AS total_production,
       pm.profit_per_mt, pm.revenue_per_mt,
       sum(h.production_mt) * CAST(pm.profit_per_mt AS DOUBLE) AS total_profit,
       sum(h.production_mt) * CAST(pm.revenue_per_mt AS DOUBLE) AS total_revenue,
       avg(e.kwh_per_ton) AS avg_energy_per_ton,
       avg(h.production_mt / r.total_charge * 100) AS avg_yield_percentage,
       avg(s.tt_time) AS avg_total_cycle_time
FROM heat_master h
JOIN grade_master g ON h.grade_id = g.grade_id
JOIN profit_margin pm ON h.grade_id = pm.grade_id
LEFT JOIN process_metrics e ON h.heat_no = e.heat_no
LEFT JOIN raw_material_log r ON h.heat_no = r.heat_no
LEFT JOIN shift_performance s ON h.heat_no = s.heat_no
WHERE r.total_charge > 0 AND h.production_mt > 0
GROUP BY g.grade, g.section, year, month, pm.profit_per_mt, pm.revenue_per_mt
