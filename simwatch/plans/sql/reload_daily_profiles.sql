SELECT cohort, day, iccid, account_id, data_total, data_up, data_down, data_rounded, sms_count, voice_raw, voice_rounded, coalesce(sms_plan_id, 0) AS sms_plan_id, coalesce(sms_zone_id, 0) AS sms_zone_id, coalesce(voice_plan_id, 0) AS voice_plan_id, coalesce(voice_zone_id, 0) AS voice_zone_id, coalesce(data_plan_id, 0) AS data_plan_id, coalesce(data_zone_id, 0) AS data_zone_id, CASE WHEN customer_name IS NULL OR customer_name = 'null' THEN '0' ELSE customer_name END AS customer_name
FROM both_profiles
