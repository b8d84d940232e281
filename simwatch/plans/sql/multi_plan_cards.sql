SELECT day, iccid, CAST(count(*) AS BIGINT) AS combos, CAST(count(DISTINCT plan_id) AS BIGINT) AS plans
FROM (SELECT DISTINCT day, iccid, plan_id, zone_id FROM q_data) GROUP BY day, iccid HAVING count(*) >= 2
