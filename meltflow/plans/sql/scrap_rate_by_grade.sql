-- Ten heat grades charging the most scrap per tonne produced.
SELECT h.grade,
       round_even(round_even(sum(r.scrap_qty_mt) * 100, 6), 0) / 100 AS total_scrap_mt,
       round_even(round_even(sum(h.production_mt) * 100, 6), 0) / 100 AS total_production_mt,
       round_even(round_even(sum(r.scrap_qty_mt) / NULLIF(sum(h.production_mt), 0) * 100 * 100, 6), 0) / 100 AS scrap_percentage
FROM heat_master h JOIN raw_material_log r ON h.heat_no = r.heat_no
GROUP BY h.grade
ORDER BY scrap_percentage DESC NULLS LAST, h.grade NULLS FIRST
LIMIT 10
