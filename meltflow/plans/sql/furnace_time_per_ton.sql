-- Grades that need more furnace minutes per tonne than all heats together.
WITH pairs AS (
    SELECT g.grade, s.tt_time, h.production_mt
    FROM heat_master h
    JOIN grade_master g ON g.grade_id = h.grade_id
    JOIN shift_performance s ON s.heat_no = h.heat_no
    WHERE s.tt_time > 0 AND h.production_mt > 0
), overall AS (
    SELECT sum(tt_time) / sum(production_mt) AS minutes FROM pairs
)
SELECT grade, count(*) AS pair_count, sum(tt_time) / sum(production_mt) AS minutes_per_ton,
       any_value(minutes) AS overall_minutes_per_ton
FROM pairs, overall
GROUP BY grade
HAVING sum(tt_time) / sum(production_mt) > any_value(minutes)
