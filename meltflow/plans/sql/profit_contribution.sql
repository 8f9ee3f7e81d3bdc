-- The fifty price groups with the largest total profit.
SELECT g.grade, g.section AS product_category, count(*) AS heat_count,
       sum(h.production_mt) AS total_production, pm.profit_per_mt, pm.revenue_per_mt,
       sum(h.production_mt) * CAST(pm.profit_per_mt AS DOUBLE) AS total_profit,
       CAST(round(CAST(pm.profit_per_mt AS DECIMAL(30, 8)) * 100 / NULLIF(pm.revenue_per_mt, 0), 2) AS DOUBLE)
           AS profit_margin_percentage
FROM heat_master h
JOIN grade_master g ON h.grade_id = g.grade_id
JOIN profit_margin pm ON h.grade_id = pm.grade_id
WHERE h.production_mt > 0
GROUP BY g.grade, g.section, pm.profit_per_mt, pm.revenue_per_mt
ORDER BY total_profit DESC NULLS LAST, g.grade, product_category NULLS FIRST, pm.profit_per_mt, pm.revenue_per_mt
LIMIT 50
