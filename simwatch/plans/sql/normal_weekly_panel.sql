-- The normal panel equals the uncapped panel while that holds at most 200,000 rows.
SELECT iccid, data_plan_id, data_zone_id, customer_name, d1_data_total, d1_data_up, d1_data_down, d1_data_rounded, d1_sms_count, d1_voice_raw, d1_voice_rounded, d2_data_total, d2_data_up, d2_data_down, d2_data_rounded, d2_sms_count, d2_voice_raw, d2_voice_rounded, d3_data_total, d3_data_up, d3_data_down, d3_data_rounded, d3_sms_count, d3_voice_raw, d3_voice_rounded, d4_data_total, d4_data_up, d4_data_down, d4_data_rounded, d4_sms_count, d4_voice_raw, d4_voice_rounded, d5_data_total, d5_data_up, d5_data_down, d5_data_rounded, d5_sms_count, d5_voice_raw, d5_voice_rounded, d6_data_total, d6_data_up, d6_data_down, d6_data_rounded, d6_sms_count, d6_voice_raw, d6_voice_rounded, d7_data_total, d7_data_up, d7_data_down, d7_data_rounded, d7_sms_count, d7_voice_raw, d7_voice_rounded
FROM panel_rows WHERE cohort = 'normal'
