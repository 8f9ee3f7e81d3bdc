-- Liquid metal weight against production by charge type and grade.
SELECT heat_id, hot_cold, grade, lm_wt, production_mt FROM heat_master
WHERE lm_wt IS NOT NULL AND production_mt IS NOT NULL AND hot_cold IS NOT NULL AND grade IS NOT NULL
