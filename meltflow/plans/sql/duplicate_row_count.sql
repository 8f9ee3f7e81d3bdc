-- Heat-log lines repeating an earlier line on every column but the line number.
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (srno) FROM heat_log)) AS BIGINT) AS duplicate_rows
FROM heat_log
