-- Pig iron left by the other charge parts.
SELECT srno, total_charge - (scrap_qty_mt + tot_dri_qty + hot_metal + remet + shrad) AS pigiron FROM heat_log
