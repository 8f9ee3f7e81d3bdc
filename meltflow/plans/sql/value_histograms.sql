-- Thirty-bin histograms of heat production and poured-back metal.
WITH v AS (
    SELECT 'production_mt' AS column_name, production_mt AS x FROM heat_master WHERE production_mt IS NOT NULL
    UNION ALL SELECT 'pour_back_metal', pour_back_metal FROM heat_master WHERE pour_back_metal IS NOT NULL
), s AS (
    SELECT column_name,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v GROUP BY column_name
), bins AS (
    SELECT s.column_name, CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * ((s.hi - s.lo) / 30) AS lower,
           s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) AS upper
    FROM s CROSS JOIN range(30) AS b(bin)
), counts AS (
    SELECT v.column_name, CAST(least(floor((v.x - s.lo) / ((s.hi - s.lo) / 30)), 29) AS INTEGER) AS bin, count(*) AS n
    FROM v JOIN s ON v.column_name = s.column_name GROUP BY 1, 2
)
SELECT b.column_name, b.bin, b.lower, b.upper, coalesce(c.n, 0) AS row_count
FROM bins b LEFT JOIN counts c ON b.column_name = c.column_name AND b.bin = c.bin
