-- Scrap, coke, DRI and lime charged per tonne produced, per heat grade.
SELECT h.grade,
       round_even(round_even(sum(r.scrap_qty_mt) / NULLIF(sum(h.production_mt), 0) * 10000, 6), 0) / 10000 AS scrap_ratio,
       round_even(round_even(sum(r.coke_req) / NULLIF(sum(h.production_mt), 0) * 10000, 6), 0) / 10000 AS coke_ratio,
       round_even(round_even(sum(r.tot_dri_qty) / NULLIF(sum(h.production_mt), 0) * 10000, 6), 0) / 10000 AS dri_ratio,
       round_even(round_even(sum(r.tot_lime_qty) / NULLIF(sum(h.production_mt), 0) * 10000, 6), 0) / 10000 AS lime_ratio
FROM heat_master h JOIN raw_material_log r ON h.heat_no = r.heat_no
GROUP BY h.grade
ORDER BY h.grade NULLS FIRST
