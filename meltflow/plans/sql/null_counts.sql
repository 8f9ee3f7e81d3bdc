-- NULL count per heat-log column, for columns with any NULL.
WITH c AS (
    UNPIVOT (SELECT count(*) FILTER (WHERE srno IS NULL) AS srno, count(*) FILTER (WHERE heat_no IS NULL) AS heat_no,
                    count(*) FILTER (WHERE heat_ts IS NULL) AS heat_ts, count(*) FILTER (WHERE grade IS NULL) AS grade,
                    count(*) FILTER (WHERE section IS NULL) AS section, count(*) FILTER (WHERE section_ic IS NULL) AS section_ic,
                    count(*) FILTER (WHERE shift_incharge IS NULL) AS shift_incharge, count(*) FILTER (WHERE sen_open IS NULL) AS sen_open,
                    count(*) FILTER (WHERE hot_cold IS NULL) AS hot_cold, count(*) FILTER (WHERE temp_time IS NULL) AS temp_time,
                    count(*) FILTER (WHERE lab_rep_time IS NULL) AS lab_rep_time, count(*) FILTER (WHERE prev_tap_time IS NULL) AS prev_tap_time,
                    count(*) FILTER (WHERE production_mt IS NULL) AS production_mt, count(*) FILTER (WHERE tt_time IS NULL) AS tt_time,
                    count(*) FILTER (WHERE melt_time IS NULL) AS melt_time, count(*) FILTER (WHERE ta_time IS NULL) AS ta_time,
                    count(*) FILTER (WHERE energy IS NULL) AS energy, count(*) FILTER (WHERE kwh_per_min IS NULL) AS kwh_per_min,
                    count(*) FILTER (WHERE tot_lime_qty IS NULL) AS tot_lime_qty, count(*) FILTER (WHERE lime IS NULL) AS lime,
                    count(*) FILTER (WHERE dolo IS NULL) AS dolo, count(*) FILTER (WHERE dolomit IS NULL) AS dolomit,
                    count(*) FILTER (WHERE total_charge IS NULL) AS total_charge, count(*) FILTER (WHERE scrap_qty_mt IS NULL) AS scrap_qty_mt,
                    count(*) FILTER (WHERE tot_dri_qty IS NULL) AS tot_dri_qty, count(*) FILTER (WHERE hot_metal IS NULL) AS hot_metal,
                    count(*) FILTER (WHERE remet IS NULL) AS remet, count(*) FILTER (WHERE shrad IS NULL) AS shrad,
                    count(*) FILTER (WHERE lm_wt IS NULL) AS lm_wt, count(*) FILTER (WHERE pour_back_metal IS NULL) AS pour_back_metal,
                    count(*) FILTER (WHERE spinning IS NULL) AS spinning, count(*) FILTER (WHERE ramming1 IS NULL) AS ramming1,
                    count(*) FILTER (WHERE ramming2 IS NULL) AS ramming2, count(*) FILTER (WHERE cpc IS NULL) AS cpc,
                    count(*) FILTER (WHERE remarks IS NULL) AS remarks, count(*) FILTER (WHERE pow_on_time IS NULL) AS pow_on_time
             FROM heat_log)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count FROM c WHERE null_count > 0
