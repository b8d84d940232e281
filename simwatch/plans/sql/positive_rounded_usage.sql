-- Data and voice records with a positive rounded measure, and all SMS records, in any SIM state.
SELECT 'data' AS feed, day, record_id, iccid, account_id, plan_id, zone_id, sim_state, data_total, data_up, data_down, data_rounded, CAST(0 AS BIGINT) AS sms_count, CAST(0 AS BIGINT) AS voice_raw, CAST(0 AS BIGINT) AS voice_rounded FROM data_usage WHERE data_rounded > 0
UNION ALL SELECT 'sms', day, record_id, iccid, account_id, plan_id, zone_id, sim_state, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), sms_count, CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM sms_usage
UNION ALL SELECT 'voice', day, record_id, iccid, account_id, plan_id, zone_id, sim_state, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), voice_raw, voice_rounded FROM voice_usage WHERE voice_rounded > 0
