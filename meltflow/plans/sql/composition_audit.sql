-- One row per heat sharing the heat number of each incomplete lab report.
SELECT h.grade_id, h.grade, q.heat_no,
       concat_ws(', ',
           CASE WHEN q.c IS NULL OR q.c = 0 THEN 'C' END,
           CASE WHEN q.si IS NULL OR q.si = 0 THEN 'SI' END,
           CASE WHEN q.mn IS NULL OR q.mn = 0 THEN 'MN' END,
           CASE WHEN q.p IS NULL OR q.p = 0 THEN 'P' END,
           CASE WHEN q.s IS NULL OR q.s = 0 THEN 'S' END) AS missing_fields
FROM quality_analysis q JOIN heat_master h ON q.heat_no = h.heat_no
WHERE q.c IS NULL OR q.c = 0 OR q.si IS NULL OR q.si = 0 OR q.mn IS NULL OR q.mn = 0
   OR q.p IS NULL OR q.p = 0 OR q.s IS NULL OR q.s = 0
