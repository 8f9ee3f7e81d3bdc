-- Heats with positive liquid metal weight and production.
SELECT heat_id, lm_wt, production_mt, pour_back_metal FROM heat_master WHERE lm_wt > 0 AND production_mt > 0
