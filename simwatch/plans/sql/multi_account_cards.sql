SELECT day, iccid, list_sort(list(account_id)) AS accounts
FROM (SELECT DISTINCT day, iccid, account_id FROM all_q WHERE account_id <> '')
GROUP BY day, iccid HAVING count(*) >= 2
