-- Liquid metal per tonne charged.
SELECT srno, lm_wt / NULLIF(total_charge, 0) AS metal_yield FROM heat_log
