-- Each grade's share of its month's production.
WITH base AS (
    SELECT *, CAST(year(heat_ts) AS INTEGER) AS year, CAST(month(heat_ts) AS INTEGER) AS month
    FROM heat_master WHERE production_mt > 0 AND heat_ts IS NOT NULL
), totals AS (
    SELECT year, month, sum(production_mt) AS total_monthly_production FROM base GROUP BY 1, 2
), grades AS (
    SELECT g.grade, b.year, b.month, sum(b.production_mt) AS grade_production, count(*) AS heat_count
    FROM base b JOIN grade_master g ON b.grade_id = g.grade_id
    GROUP BY 1, 2, 3
)
SELECT gr.grade, gr.year, gr.month, gr.grade_production, t.total_monthly_production,
       round_even(round_even(gr.grade_production / NULLIF(t.total_monthly_production, 0) * 100 * 100, 6), 0) / 100
           AS grade_mix_percentage,
       gr.heat_count
FROM grades gr JOIN totals t ON gr.year = t.year AND gr.month = t.month
ORDER BY gr.year DESC, gr.month DESC, grade_mix_percentage DESC, gr.grade
