-- Heats with grade-list attributes joined by grade name.
SELECT h.heat_id, h.heat_no, h.grade_id AS grade_id_x, h.grade, h.heat_ts, h.production_mt, h.lm_wt,
       h.pour_back_metal, h.hot_cold, h.sen_open, h.section_ic, g.grade_id AS grade_id_y, g.section
FROM heat_master h LEFT JOIN grade_master g ON h.grade = g.grade
