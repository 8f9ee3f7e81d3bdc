-- Mean heat production per recorded tapping time.
SELECT heat_ts, avg(production_mt) AS avg_production_mt FROM heat_master WHERE heat_ts IS NOT NULL
GROUP BY heat_ts ORDER BY heat_ts
