SELECT day, record_id, iccid, account_id, sim_state, plan_id, zone_id, voice_raw, voice_rounded FROM voice_usage
