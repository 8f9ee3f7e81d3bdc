-- Liquid metal weight as a population z-score.
WITH s AS (SELECT avg(lm_wt) AS m, stddev_pop(lm_wt) AS sd FROM heat_log)
SELECT srno, CASE WHEN lm_wt IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (lm_wt - m) / sd END AS lm_wt_std
FROM heat_log, s
