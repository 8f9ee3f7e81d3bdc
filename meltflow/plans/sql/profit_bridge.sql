-- Each month's change in profit by grade, split into volume and mix.
WITH kept AS (
    SELECT CAST(date_trunc('month', h.heat_ts) AS DATE) AS month, h.grade_id, h.production_mt AS tons, CAST(p.profit_per_mt AS DOUBLE) AS profit
    FROM heat_master h JOIN profit_margin p ON p.grade_id = h.grade_id
    WHERE h.production_mt > 0 AND h.heat_ts IS NOT NULL
), months AS (
    SELECT month, sum(tons) AS t FROM kept GROUP BY month
), steps AS (
    SELECT a.month, a.t, b.month AS before, b.t AS t0
    FROM months a JOIN months b ON b.month = (SELECT max(c.month) FROM months c WHERE c.month < a.month)
), pairs AS (
    SELECT s.month, s.t, s.t0, k.grade_id, k.profit,
           coalesce(sum(k.tons) FILTER (k.month = s.month), 0) AS now,
           coalesce(sum(k.tons) FILTER (k.month = s.before), 0) AS earlier
    FROM steps s JOIN kept k ON k.month IN (s.month, s.before)
    GROUP BY ALL
)
SELECT p.month, p.grade_id, g.grade, now AS production_mt, earlier AS prev_production_mt,
       (now - earlier) * profit AS profit_change,
       earlier * (t / t0 - 1) * profit AS volume_effect,
       (now - earlier) * profit - earlier * (t / t0 - 1) * profit AS mix_effect
FROM pairs p LEFT JOIN grade_master g ON g.grade_id = p.grade_id
