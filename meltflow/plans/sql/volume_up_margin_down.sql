-- Grade-months where production rose but mean profit per tonne fell.
WITH monthly AS (
    SELECT g.grade, CAST(year(h.heat_ts) AS INTEGER) AS year, CAST(month(h.heat_ts) AS INTEGER) AS month,
           sum(h.production_mt) AS monthly_production,
           CAST(round(avg(CAST(pm.profit_per_mt AS DECIMAL(38, 10))), 6) AS DECIMAL(14, 6)) AS profit_margin
    FROM heat_master h
    JOIN grade_master g ON h.grade_id = g.grade_id
    JOIN profit_margin pm ON h.grade_id = pm.grade_id
    GROUP BY 1, 2, 3
), lagged AS (
    SELECT *, lag(monthly_production) OVER w AS prev_p, lag(profit_margin) OVER w AS prev_m
    FROM monthly
    WINDOW w AS (PARTITION BY grade ORDER BY year NULLS FIRST, month NULLS FIRST)
)
SELECT grade, year, month, monthly_production, profit_margin,
       monthly_production - prev_p AS production_change,
       CAST(profit_margin - prev_m AS DECIMAL(15, 6)) AS profit_margin_change,
       'WARNING: Volume up but margin down' AS trend_status
FROM lagged
WHERE prev_p IS NOT NULL AND prev_m IS NOT NULL
  AND monthly_production > prev_p AND profit_margin < prev_m
ORDER BY production_change DESC
