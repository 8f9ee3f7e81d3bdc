-- Production against liquid metal weight and against poured-back metal.
SELECT heat_id, 'lm_wt' AS x_column, lm_wt AS x, production_mt AS y FROM heat_master WHERE lm_wt IS NOT NULL AND production_mt IS NOT NULL
UNION ALL
SELECT heat_id, 'pour_back_metal', pour_back_metal, production_mt FROM heat_master WHERE pour_back_metal IS NOT NULL AND production_mt IS NOT NULL
