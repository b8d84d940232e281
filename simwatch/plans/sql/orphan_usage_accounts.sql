SELECT day, account_id, CAST(count(*) AS BIGINT) AS records FROM all_wf u
WHERE NOT EXISTS (SELECT 1 FROM snapshot s WHERE s.day = u.day AND s.account_id = u.account_id)
GROUP BY day, account_id
