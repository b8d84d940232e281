SELECT feed, day, record_id, iccid, account_id, plan_id, zone_id FROM all_wf
WHERE sim_state = '6' AND account_id IN (SELECT value FROM watch_accounts)
