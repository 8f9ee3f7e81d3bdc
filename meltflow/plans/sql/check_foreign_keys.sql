-- Child rows whose reference matches no parent row.
SELECT 'heat_master.grade_id -> grade_master.grade_id' AS relation, count(*) AS orphan_rows
FROM heat_master c WHERE c.grade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM grade_master p WHERE p.grade_id = c.grade_id)
UNION ALL SELECT 'profit_margin.grade_id -> grade_master.grade_id', count(*)
FROM profit_margin c WHERE c.grade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM grade_master p WHERE p.grade_id = c.grade_id)
UNION ALL SELECT 'raw_material_log.heat_no -> heat_master.heat_no', count(*)
FROM raw_material_log c WHERE c.heat_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heat_master p WHERE p.heat_no = c.heat_no)
UNION ALL SELECT 'process_metrics.heat_no -> heat_master.heat_no', count(*)
FROM process_metrics c WHERE c.heat_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heat_master p WHERE p.heat_no = c.heat_no)
UNION ALL SELECT 'shift_performance.heat_no -> heat_master.heat_no', count(*)
FROM shift_performance c WHERE c.heat_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heat_master p WHERE p.heat_no = c.heat_no)
UNION ALL SELECT 'quality_analysis.heat_no -> heat_master.heat_no', count(*)
FROM quality_analysis c WHERE c.heat_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM heat_master p WHERE p.heat_no = c.heat_no)
