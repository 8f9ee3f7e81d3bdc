-- Lines, production and delay minutes per shift lead.
SELECT upper(regexp_replace(shift_incharge, '^\s+|\s+$', '', 'g')) AS shift_incharge, count(*) AS line_count,
       sum(production_mt) AS total_production_mt, sum(delay) AS total_delay_minutes, avg(delay) AS avg_delay_minutes
FROM (
    SELECT *, CASE WHEN tt_time - (melt_time + ta_time) < 0 THEN 0 ELSE tt_time - (melt_time + ta_time) END AS delay
    FROM heat_log
)
GROUP BY 1
