-- Per crew and month: heats with a shift record of the crew, their production,
-- the crew's mean times over its distinct shift records, and the mean of each
-- heat's average positive energy per tonne.
WITH shifts AS (
    SELECT DISTINCT * FROM shift_performance WHERE heat_no IS NOT NULL AND shift IS NOT NULL
),
crews AS (
    SELECT heat_no, shift AS crew,
           sum(tt_time) AS s_tt, count(tt_time) AS n_tt,
           sum(melt_time) AS s_melt, count(melt_time) AS n_melt,
           sum(ta_time) AS s_ta, count(ta_time) AS n_ta
    FROM shifts GROUP BY heat_no, shift
),
energy AS (
    SELECT heat_no, avg(kwh_per_ton) AS kwh
    FROM process_metrics WHERE heat_no IS NOT NULL AND kwh_per_ton > 0 GROUP BY heat_no
)
SELECT c.crew,
       CAST(year(h.heat_ts) AS INTEGER) AS year,
       CAST(month(h.heat_ts) AS INTEGER) AS month,
       count(*) AS heat_count,
       sum(h.production_mt) AS total_production,
       sum(c.s_tt) / nullif(sum(c.n_tt), 0) AS avg_tap_to_tap,
       sum(c.s_melt) / nullif(sum(c.n_melt), 0) AS avg_melt_time,
       sum(c.s_ta) / nullif(sum(c.n_ta), 0) AS avg_turnaround_time,
       avg(e.kwh) AS avg_energy_per_ton
FROM heat_master h
JOIN crews c ON c.heat_no = h.heat_no
LEFT JOIN energy e ON e.heat_no = h.heat_no
WHERE h.production_mt > 0 AND h.heat_ts IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
