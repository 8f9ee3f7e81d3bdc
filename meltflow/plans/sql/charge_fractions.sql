-- Shares of direct-reduced iron and scrap in the total charge.
SELECT srno, tot_dri_qty / NULLIF(total_charge, 0) AS dri_fraction, scrap_qty_mt / NULLIF(total_charge, 0) AS scrap_fraction
FROM heat_log
