-- Month-over-month production change per grade over months with three heats.
WITH months AS (
    SELECT g.grade, CAST(year(h.heat_ts) AS INTEGER) AS year, CAST(month(h.heat_ts) AS INTEGER) AS month,
           sum(h.production_mt) AS total_production, count(*) AS heat_count
    FROM heat_master h JOIN grade_master g ON h.grade_id = g.grade_id
    WHERE h.production_mt > 0 AND h.heat_ts IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING count(*) >= 3
), lagged AS (
    SELECT *, lag(total_production) OVER (PARTITION BY grade ORDER BY year, month) AS prev_month_production
    FROM months
)
SELECT grade, year, month, total_production, prev_month_production,
       round_even(round_even(CASE WHEN prev_month_production > 0
                       THEN (total_production - prev_month_production) / prev_month_production * 100 END * 100, 6), 0) / 100
           AS mom_change_percent,
       round_even(round_even((total_production - prev_month_production) * 100, 6), 0) / 100 AS mom_change_absolute,
       heat_count
FROM lagged
WHERE prev_month_production IS NOT NULL
ORDER BY grade, year DESC, month DESC
