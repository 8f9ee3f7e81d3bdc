-- NULL and repeated key values of each model table.
WITH k AS (
    SELECT 'grade_master' AS table_name, 'grade_id' AS key_column, grade_id AS v FROM grade_master
    UNION ALL SELECT 'profit_margin', 'grade_id', grade_id FROM profit_margin
    UNION ALL SELECT 'heat_master', 'heat_id', heat_id FROM heat_master
    UNION ALL SELECT 'raw_material_log', 'log_id', log_id FROM raw_material_log
    UNION ALL SELECT 'process_metrics', 'metric_id', metric_id FROM process_metrics
    UNION ALL SELECT 'shift_performance', 'shift_id', shift_id FROM shift_performance
    UNION ALL SELECT 'quality_analysis', 'qa_id', qa_id FROM quality_analysis
), per AS (SELECT table_name, key_column, v, count(*) AS c FROM k GROUP BY ALL)
SELECT table_name, key_column, CAST(sum(c) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN v IS NULL THEN c END), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND c > 1) AS BIGINT) AS duplicate_keys
FROM per GROUP BY table_name, key_column
