-- Upper-cased grade and shift-lead texts.
SELECT srno, upper(grade) AS grade, upper(shift_incharge) AS shift_incharge FROM heat_log
