-- Pair-plot points among liquid metal weight, production, poured-back metal and nozzle opening.
WITH v AS (
    SELECT heat_id, lm_wt AS a, production_mt AS b, pour_back_metal AS c, CAST(sen_open AS DOUBLE) AS d FROM heat_master
)
SELECT heat_id, 'lm_wt' AS col_x, 'production_mt' AS col_y, a AS x, b AS y FROM v WHERE a IS NOT NULL AND b IS NOT NULL
UNION ALL SELECT heat_id, 'lm_wt', 'pour_back_metal', a, c FROM v WHERE a IS NOT NULL AND c IS NOT NULL
UNION ALL SELECT heat_id, 'lm_wt', 'sen_open', a, d FROM v WHERE a IS NOT NULL AND d IS NOT NULL
UNION ALL SELECT heat_id, 'production_mt', 'pour_back_metal', b, c FROM v WHERE b IS NOT NULL AND c IS NOT NULL
UNION ALL SELECT heat_id, 'production_mt', 'sen_open', b, d FROM v WHERE b IS NOT NULL AND d IS NOT NULL
UNION ALL SELECT heat_id, 'pour_back_metal', 'sen_open', c, d FROM v WHERE c IS NOT NULL AND d IS NOT NULL
