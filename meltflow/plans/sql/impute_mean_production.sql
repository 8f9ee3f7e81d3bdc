-- Missing production filled with the mean production.
SELECT srno, coalesce(production_mt, (SELECT avg(production_mt) FROM heat_log)) AS production_mt FROM heat_log
