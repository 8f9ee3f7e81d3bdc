-- Sign-corrected power rate and melting power per line.
SELECT srno, abs(kwh_per_min) AS kwh_per_min, abs(kwh_per_min) * melt_time AS power FROM heat_log
