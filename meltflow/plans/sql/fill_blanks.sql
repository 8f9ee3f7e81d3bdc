-- Zero for missing or blank sparse entries.
SELECT srno,
       CASE WHEN sen_open IS NULL OR regexp_matches(sen_open, '^[ \t\n\r\f\v]*$') THEN '0' ELSE sen_open END AS sen_open,
       coalesce(hot_cold, 0.0) AS hot_cold, coalesce(temp_time, 0.0) AS temp_time
FROM heat_log
