-- Sorted integer codes of section, shift lead and section in-charge; NULL gets the count.
WITH sec AS (SELECT section AS v, CAST(row_number() OVER (ORDER BY section COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT section FROM heat_log WHERE section IS NOT NULL)),
     shi AS (SELECT shift_incharge AS v, CAST(row_number() OVER (ORDER BY shift_incharge COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT shift_incharge FROM heat_log WHERE shift_incharge IS NOT NULL)),
     sic AS (SELECT section_ic AS v, CAST(row_number() OVER (ORDER BY section_ic COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT section_ic FROM heat_log WHERE section_ic IS NOT NULL))
SELECT h.srno,
       coalesce(a.code, CAST((SELECT count(*) FROM sec) AS INTEGER)) AS section,
       coalesce(b.code, CAST((SELECT count(*) FROM shi) AS INTEGER)) AS shift_incharge,
       coalesce(c.code, CAST((SELECT count(*) FROM sic) AS INTEGER)) AS section_ic
FROM heat_log h
LEFT JOIN sec a ON h.section = a.v
LEFT JOIN shi b ON h.shift_incharge = b.v
LEFT JOIN sic c ON h.section_ic = c.v
