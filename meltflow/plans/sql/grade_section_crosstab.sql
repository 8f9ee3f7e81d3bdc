-- Zero-filled heats by grade and section in long form.
WITH pairs AS (
    SELECT h.grade, g.section FROM heat_master h LEFT JOIN grade_master g ON h.grade_id = g.grade_id
    WHERE h.grade IS NOT NULL AND g.section IS NOT NULL
), grades AS (SELECT DISTINCT grade FROM pairs), sections AS (SELECT DISTINCT section FROM pairs),
counts AS (SELECT grade, section, count(*) AS n FROM pairs GROUP BY grade, section)
SELECT gr.grade, s.section, coalesce(c.n, 0) AS heat_count
FROM grades gr CROSS JOIN sections s LEFT JOIN counts c ON c.grade = gr.grade AND c.section = s.section
