-- Process capability of each grade's lab chemistry against the grade's limits.
WITH reports AS (
    SELECT DISTINCT * FROM quality_analysis
), grades AS (
    SELECT DISTINCT heat_no, grade_id FROM heat_master
), measured AS (
    SELECT g.grade_id, e.element, e.x
    FROM reports r
    JOIN grades g ON g.heat_no = r.heat_no,
    LATERAL (VALUES ('C', r.c), ('SI', r.si), ('MN', r.mn), ('P', r.p), ('S', r.s)) AS e(element, x)
    WHERE e.x IS NOT NULL AND e.x <> 0
), limits AS (
    SELECT l.grade_id, e.element, e.lo, e.hi
    FROM grade_chemistry l,
    LATERAL (VALUES ('C', l.c_min, l.c_max), ('SI', l.si_min, l.si_max), ('MN', l.mn_min, l.mn_max),
                    ('P', NULL, l.p_max), ('S', NULL, l.s_max)) AS e(element, lo, hi)
), stats AS (
    SELECT grade_id, element, count(*) AS n, avg(x) AS mean,
           CASE WHEN count(*) = 1 THEN NULL WHEN min(x) = max(x) THEN 0.0 ELSE stddev_samp(x) END AS sd
    FROM measured GROUP BY grade_id, element
)
SELECT s.grade_id, m.grade, s.element, s.n AS value_count, s.mean AS mean_value, s.sd AS std_dev,
       l.lo AS lower_limit, l.hi AS upper_limit,
       CASE WHEN s.sd > 0 AND l.lo <= l.hi THEN (l.hi - l.lo) / (6 * s.sd) END AS cp,
       CASE WHEN s.sd > 0 AND NOT coalesce(l.lo > l.hi, false) THEN least(l.hi - s.mean, s.mean - l.lo) / (3 * s.sd) END AS cpk
FROM stats s
JOIN limits l ON l.grade_id = s.grade_id AND l.element = s.element
LEFT JOIN grade_master m ON m.grade_id = s.grade_id
