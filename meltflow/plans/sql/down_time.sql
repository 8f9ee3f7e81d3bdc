-- Furnace down time per line.
SELECT srno, CASE WHEN tt_time - (melt_time + ta_time) < 0 THEN 0.0 ELSE tt_time - (melt_time + ta_time) END AS down_time
FROM heat_log
