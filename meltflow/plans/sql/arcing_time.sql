-- Down time and arcing time per line.
WITH d AS (
    SELECT srno, melt_time, ta_time,
           CASE WHEN tt_time - (melt_time + ta_time) < 0 THEN 0.0 ELSE tt_time - (melt_time + ta_time) END AS down_time
    FROM heat_log
)
SELECT srno, down_time,
       CASE WHEN melt_time - (ta_time + down_time) < 0 THEN 0.0 ELSE melt_time - (ta_time + down_time) END AS arcing_time
FROM d
