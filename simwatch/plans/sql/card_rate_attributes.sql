SELECT DISTINCT feed, day, iccid, plan_id, zone_id FROM all_q
