-- Best and worst three price groups per product category.
WITH groups AS (
    SELECT g.grade, g.section AS product_category, sum(h.production_mt) AS total_production,
           sum(h.production_mt) * CAST(pm.profit_per_mt AS DOUBLE) AS total_profit,
           sum(h.production_mt) * CAST(pm.revenue_per_mt AS DOUBLE) AS total_revenue
    FROM heat_master h
    JOIN grade_master g ON h.grade_id = g.grade_id
    JOIN profit_margin pm ON h.grade_id = pm.grade_id
    WHERE h.production_mt > 0
    GROUP BY g.grade, g.section, pm.profit_per_mt, pm.revenue_per_mt
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY product_category ORDER BY total_profit DESC) AS top_rank,
           rank() OVER (PARTITION BY product_category ORDER BY total_profit ASC) AS low_rank
    FROM groups
)
SELECT product_category, grade, total_production, total_profit,
       round_even(round_even(total_profit / NULLIF(total_revenue, 0) * 100 * 100, 6), 0) / 100 AS profit_margin_percentage,
       CASE WHEN top_rank <= 3 THEN 'TOP Performer' ELSE 'LOW Performer' END AS performance_status
FROM ranked
WHERE top_rank <= 3 OR low_rank <= 3
ORDER BY product_category NULLS FIRST, performance_status, total_profit DESC
