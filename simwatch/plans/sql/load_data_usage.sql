SELECT day, record_id, iccid, account_id, sim_state, plan_id, zone_id, data_total, data_up, data_down, data_rounded
FROM data_usage
