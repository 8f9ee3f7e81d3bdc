-- Mean heat production per section in-charge code.
SELECT section_ic, avg(production_mt) AS avg_production_mt FROM heat_master WHERE section_ic IS NOT NULL GROUP BY section_ic
