-- Heats per nozzle-opening code and per section in-charge code.
SELECT 'sen_open' AS column_name, sen_open AS value, count(*) AS row_count FROM heat_master WHERE sen_open IS NOT NULL GROUP BY sen_open
UNION ALL
SELECT 'section_ic', section_ic, count(*) FROM heat_master WHERE section_ic IS NOT NULL GROUP BY section_ic
