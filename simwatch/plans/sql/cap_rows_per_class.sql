-- Every labelled row while each label holds at most 50,000 of them.
SELECT iccid,
       [CAST(d1_data_total AS DOUBLE), CAST(d1_data_up AS DOUBLE), CAST(d1_data_down AS DOUBLE), CAST(d1_data_rounded AS DOUBLE), CAST(d1_sms_count AS DOUBLE), CAST(d1_voice_raw AS DOUBLE), CAST(d1_voice_rounded AS DOUBLE), CAST(d2_data_total AS DOUBLE), CAST(d2_data_up AS DOUBLE), CAST(d2_data_down AS DOUBLE), CAST(d2_data_rounded AS DOUBLE), CAST(d2_sms_count AS DOUBLE), CAST(d2_voice_raw AS DOUBLE), CAST(d2_voice_rounded AS DOUBLE), CAST(d3_data_total AS DOUBLE), CAST(d3_data_up AS DOUBLE), CAST(d3_data_down AS DOUBLE), CAST(d3_data_rounded AS DOUBLE), CAST(d3_sms_count AS DOUBLE), CAST(d3_voice_raw AS DOUBLE), CAST(d3_voice_rounded AS DOUBLE), CAST(d4_data_total AS DOUBLE), CAST(d4_data_up AS DOUBLE), CAST(d4_data_down AS DOUBLE), CAST(d4_data_rounded AS DOUBLE), CAST(d4_sms_count AS DOUBLE), CAST(d4_voice_raw AS DOUBLE), CAST(d4_voice_rounded AS DOUBLE), CAST(d5_data_total AS DOUBLE), CAST(d5_data_up AS DOUBLE), CAST(d5_data_down AS DOUBLE), CAST(d5_data_rounded AS DOUBLE), CAST(d5_sms_count AS DOUBLE), CAST(d5_voice_raw AS DOUBLE), CAST(d5_voice_rounded AS DOUBLE), CAST(d6_data_total AS DOUBLE), CAST(d6_data_up AS DOUBLE), CAST(d6_data_down AS DOUBLE), CAST(d6_data_rounded AS DOUBLE), CAST(d6_sms_count AS DOUBLE), CAST(d6_voice_raw AS DOUBLE), CAST(d6_voice_rounded AS DOUBLE), CAST(d7_data_total AS DOUBLE), CAST(d7_data_up AS DOUBLE), CAST(d7_data_down AS DOUBLE), CAST(d7_data_rounded AS DOUBLE), CAST(d7_sms_count AS DOUBLE), CAST(d7_voice_raw AS DOUBLE), CAST(d7_voice_rounded AS DOUBLE)] AS features,
       CASE WHEN cohort = 'flagged' THEN 1.0 ELSE 0.0 END AS label
FROM panel_rows
