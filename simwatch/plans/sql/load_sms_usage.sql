SELECT day, record_id, iccid, account_id, sim_state, plan_id, zone_id, sms_count FROM sms_usage
