-- One row per heat of the wide log: lines equal in all but their number are one heat.
WITH heats AS (
    SELECT min(srno) AS heat_id, COLUMNS(* EXCLUDE (srno)) FROM heat_log GROUP BY ALL
), named AS (
    SELECT *, nullif(nullif(regexp_replace(upper(grade), '[^A-Z0-9]', '', 'g'), ''), 'NAN') AS code FROM heats
), ids AS (
    SELECT nullif(nullif(regexp_replace(upper(grade), '[^A-Z0-9]', '', 'g'), ''), 'NAN') AS code, min(grade_id) AS grade_id
    FROM grade_master GROUP BY 1
)
SELECT h.heat_id, CAST(trunc(h.heat_no) AS BIGINT) AS heat_no, i.grade_id, coalesce(h.code, 'Unknown') AS grade, h.heat_ts,
       h.production_mt, h.lm_wt, h.pour_back_metal, CAST(coalesce(h.hot_cold, 0) AS INT) AS hot_cold,
       coalesce(TRY_CAST(trim(h.sen_open) AS INT), 0) AS sen_open,
       TRY_CAST(regexp_extract(h.section_ic, '\d+') AS INT) AS section_ic
FROM named h LEFT JOIN ids i ON i.code = h.code
