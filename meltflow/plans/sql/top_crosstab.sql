-- Heats of the fifteen commonest grades by the ten commonest sections, zeros included.
WITH hs AS (
    SELECT h.grade, g.section FROM heat_master h LEFT JOIN grade_master g ON h.grade_id = g.grade_id
), tg AS (
    SELECT grade FROM hs WHERE grade IS NOT NULL GROUP BY grade ORDER BY count(*) DESC, grade LIMIT 15
), ts AS (
    SELECT section FROM hs WHERE section IS NOT NULL GROUP BY section ORDER BY count(*) DESC, section LIMIT 10
), counts AS (
    SELECT grade, section, count(*) AS n FROM hs GROUP BY grade, section
)
SELECT tg.grade, ts.section, coalesce(c.n, 0) AS heat_count
FROM tg CROSS JOIN ts LEFT JOIN counts c ON c.grade = tg.grade AND c.section = ts.section
