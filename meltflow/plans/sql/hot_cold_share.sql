-- Count and percentage of hot and cold charged heats.
SELECT hot_cold, count(*) AS row_count,
       round_even(round_even(count(*) / (SELECT count(*) FROM heat_master WHERE hot_cold IS NOT NULL) * 100 * 10, 6), 0) / 10 AS percentage
FROM heat_master WHERE hot_cold IS NOT NULL GROUP BY hot_cold
