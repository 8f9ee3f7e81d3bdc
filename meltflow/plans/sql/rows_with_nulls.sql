-- Heat-log rows with a NULL among the columns that hold any value (pow_on_time holds none).
SELECT count(*) FILTER (WHERE srno IS NULL OR heat_no IS NULL OR heat_ts IS NULL OR grade IS NULL OR section IS NULL
       OR section_ic IS NULL OR shift_incharge IS NULL OR sen_open IS NULL OR hot_cold IS NULL OR temp_time IS NULL
       OR lab_rep_time IS NULL OR prev_tap_time IS NULL OR production_mt IS NULL OR tt_time IS NULL OR melt_time IS NULL
       OR ta_time IS NULL OR energy IS NULL OR kwh_per_min IS NULL OR tot_lime_qty IS NULL OR lime IS NULL OR dolo IS NULL
       OR dolomit IS NULL OR total_charge IS NULL OR scrap_qty_mt IS NULL OR tot_dri_qty IS NULL OR hot_metal IS NULL
       OR remet IS NULL OR shrad IS NULL OR lm_wt IS NULL OR pour_back_metal IS NULL OR spinning IS NULL OR ramming1 IS NULL
       OR ramming2 IS NULL OR cpc IS NULL OR remarks IS NULL) AS rows_with_null,
       count(*) AS total_rows
FROM heat_log
