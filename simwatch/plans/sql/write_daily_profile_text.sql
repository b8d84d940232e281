SELECT cohort, day, '[' || coalesce(iccid, 'null') || ',' || coalesce(strftime(snapshot_day, '%Y%m%d'), 'null') || ',' || coalesce(account_id, 'null') || ',' || coalesce(CAST(data_total AS VARCHAR), 'null') || ',' || coalesce(CAST(data_up AS VARCHAR), 'null') || ',' || coalesce(CAST(data_down AS VARCHAR), 'null') || ',' || coalesce(CAST(data_rounded AS VARCHAR), 'null') || ',' || coalesce(CAST(sms_count AS VARCHAR), 'null') || ',' || coalesce(CAST(voice_raw AS VARCHAR), 'null') || ',' || coalesce(CAST(voice_rounded AS VARCHAR), 'null') || ',' || coalesce(CAST(sms_plan_id AS VARCHAR), 'null') || ',' || coalesce(CAST(sms_zone_id AS VARCHAR), 'null') || ',' || coalesce(CAST(voice_plan_id AS VARCHAR), 'null') || ',' || coalesce(CAST(voice_zone_id AS VARCHAR), 'null') || ',' || coalesce(CAST(data_plan_id AS VARCHAR), 'null') || ',' || coalesce(CAST(data_zone_id AS VARCHAR), 'null') || ',' || coalesce(customer_name, 'null') || ']' AS line
FROM both_profiles
