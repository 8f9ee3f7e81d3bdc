-- Melting-to-turnaround ratio and down-time share of the cycle.
SELECT srno, melt_time / NULLIF(ta_time, 0) AS melt_to_turnaround_ratio,
       CASE WHEN tt_time - (melt_time + ta_time) < 0 THEN 0.0 ELSE tt_time - (melt_time + ta_time) END
           / NULLIF(tt_time, 0) AS down_time_fraction
FROM heat_log
