-- Heats per grade and charge type.
SELECT grade, hot_cold, count(*) AS heat_count FROM heat_master
WHERE grade IS NOT NULL AND hot_cold IS NOT NULL GROUP BY grade, hot_cold
