-- Lime not accounted for by lime, dolo and dolomite additions.
SELECT srno, tot_lime_qty - (lime + dolo + dolomit) AS lime2 FROM heat_log
