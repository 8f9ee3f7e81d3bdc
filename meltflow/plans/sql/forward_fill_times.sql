-- Lab-report and previous-tap times carried down in line order.
SELECT srno,
       last_value(lab_rep_time IGNORE NULLS) OVER w AS lab_rep_time,
       last_value(prev_tap_time IGNORE NULLS) OVER w AS prev_tap_time
FROM heat_log
WINDOW w AS (ORDER BY srno ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
