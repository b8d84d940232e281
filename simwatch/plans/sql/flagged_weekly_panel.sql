SELECT DISTINCT d1.iccid,
       d1.data_plan_id,
       d1.data_zone_id,
       d1.customer_name,
       d1.data_total AS d1_data_total,
       d1.data_up AS d1_data_up,
       d1.data_down AS d1_data_down,
       d1.data_rounded AS d1_data_rounded,
       d1.sms_count AS d1_sms_count,
       d1.voice_raw AS d1_voice_raw,
       d1.voice_rounded AS d1_voice_rounded,
       d2.data_total AS d2_data_total,
       d2.data_up AS d2_data_up,
       d2.data_down AS d2_data_down,
       d2.data_rounded AS d2_data_rounded,
       d2.sms_count AS d2_sms_count,
       d2.voice_raw AS d2_voice_raw,
       d2.voice_rounded AS d2_voice_rounded,
       d3.data_total AS d3_data_total,
       d3.data_up AS d3_data_up,
       d3.data_down AS d3_data_down,
       d3.data_rounded AS d3_data_rounded,
       d3.sms_count AS d3_sms_count,
       d3.voice_raw AS d3_voice_raw,
       d3.voice_rounded AS d3_voice_rounded,
       d4.data_total AS d4_data_total,
       d4.data_up AS d4_data_up,
       d4.data_down AS d4_data_down,
       d4.data_rounded AS d4_data_rounded,
       d4.sms_count AS d4_sms_count,
       d4.voice_raw AS d4_voice_raw,
       d4.voice_rounded AS d4_voice_rounded,
       d5.data_total AS d5_data_total,
       d5.data_up AS d5_data_up,
       d5.data_down AS d5_data_down,
       d5.data_rounded AS d5_data_rounded,
       d5.sms_count AS d5_sms_count,
       d5.voice_raw AS d5_voice_raw,
       d5.voice_rounded AS d5_voice_rounded,
       d6.data_total AS d6_data_total,
       d6.data_up AS d6_data_up,
       d6.data_down AS d6_data_down,
       d6.data_rounded AS d6_data_rounded,
       d6.sms_count AS d6_sms_count,
       d6.voice_raw AS d6_voice_raw,
       d6.voice_rounded AS d6_voice_rounded,
       d7.data_total AS d7_data_total,
       d7.data_up AS d7_data_up,
       d7.data_down AS d7_data_down,
       d7.data_rounded AS d7_data_rounded,
       d7.sms_count AS d7_sms_count,
       d7.voice_raw AS d7_voice_raw,
       d7.voice_rounded AS d7_voice_rounded
FROM (SELECT 1) AS one
JOIN day_sets d1 ON d1.day = DATE '2024-03-22' + 0 AND d1.cohort = 'flagged'
JOIN (SELECT DISTINCT cohort, iccid, day, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded FROM day_sets) d2
  ON d2.cohort = d1.cohort AND d2.iccid = d1.iccid AND d2.day = DATE '2024-03-22' + 1
JOIN (SELECT DISTINCT cohort, iccid, day, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded FROM day_sets) d3
  ON d3.cohort = d1.cohort AND d3.iccid = d1.iccid AND d3.day = DATE '2024-03-22' + 2
JOIN (SELECT DISTINCT cohort, iccid, day, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded FROM day_sets) d4
  ON d4.cohort = d1.cohort AND d4.iccid = d1.iccid AND d4.day = DATE '2024-03-22' + 3
JOIN (SELECT DISTINCT cohort, iccid, day, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded FROM day_sets) d5
  ON d5.cohort = d1.cohort AND d5.iccid = d1.iccid AND d5.day = DATE '2024-03-22' + 4
JOIN (SELECT DISTINCT cohort, iccid, day, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded FROM day_sets) d6
  ON d6.cohort = d1.cohort AND d6.iccid = d1.iccid AND d6.day = DATE '2024-03-22' + 5
JOIN (SELECT DISTINCT cohort, iccid, day, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded FROM day_sets) d7
  ON d7.cohort = d1.cohort AND d7.iccid = d1.iccid AND d7.day = DATE '2024-03-22' + 6
