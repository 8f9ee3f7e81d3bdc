-- Integer heat numbers, fractions dropped toward zero.
SELECT srno, CAST(trunc(heat_no) AS BIGINT) AS heat_no FROM heat_log
