WITH known AS (SELECT DISTINCT heat_no FROM heat_master),
reports AS (
    SELECT DISTINCT * FROM quality_analysis WHERE heat_no IN (SELECT heat_no FROM known)
),
chem AS (
    SELECT heat_no,
           avg(CASE WHEN c <> 0 THEN c END) AS c,
           avg(CASE WHEN si <> 0 THEN si END) AS si,
           avg(CASE WHEN mn <> 0 THEN mn END) AS mn,
           avg(CASE WHEN p <> 0 THEN p END) AS p,
           avg(CASE WHEN s <> 0 THEN s END) AS s
    FROM reports GROUP BY heat_no
),
energy AS (
    SELECT heat_no, avg(kwh_per_ton) AS kwh_per_ton
    FROM process_metrics
    WHERE kwh_per_ton > 0 AND heat_no IN (SELECT heat_no FROM known)
    GROUP BY heat_no
),
joined AS (SELECT * FROM chem JOIN energy USING (heat_no)),
pairs AS (
    SELECT 'C' AS element, c AS x, kwh_per_ton AS y FROM joined
    UNION ALL SELECT 'SI', si, kwh_per_ton FROM joined
    UNION ALL SELECT 'MN', mn, kwh_per_ton FROM joined
    UNION ALL SELECT 'P', p, kwh_per_ton FROM joined
    UNION ALL SELECT 'S', s, kwh_per_ton FROM joined
)
SELECT element,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS heat_no_count,
       corr(x, y) AS correlation
FROM pairs
GROUP BY element
