-- Oxygen requirement per line.
SELECT srno, energy * 0.002 AS o2req FROM heat_log
