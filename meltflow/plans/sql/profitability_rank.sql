-- Price groups ranked by total profit within each product category.
WITH groups AS (
    SELECT g.grade, g.section AS product_category, sum(h.production_mt) AS total_production,
           pm.profit_per_mt,
           sum(h.production_mt) * CAST(pm.profit_per_mt AS DOUBLE) AS total_profit,
           sum(h.production_mt) * CAST(pm.revenue_per_mt AS DOUBLE) AS total_revenue
    FROM heat_master h
    JOIN grade_master g ON h.grade_id = g.grade_id
    JOIN profit_margin pm ON h.grade_id = pm.grade_id
    WHERE h.production_mt > 0
    GROUP BY g.grade, g.section, pm.profit_per_mt, pm.revenue_per_mt
)
SELECT grade, product_category, total_production, profit_per_mt, total_profit, total_revenue,
       CAST(rank() OVER (PARTITION BY product_category ORDER BY total_profit DESC) AS INTEGER) AS profitability_rank,
       round_even(round_even(total_profit / NULLIF(total_revenue, 0) * 100 * 100, 6), 0) / 100 AS profit_margin_percentage
FROM groups
ORDER BY product_category NULLS FIRST, profitability_rank
