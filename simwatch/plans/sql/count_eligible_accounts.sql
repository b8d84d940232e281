SELECT s.day, CAST(count(DISTINCT e.account_id) AS BIGINT) AS eligible_accounts
FROM (SELECT DISTINCT day FROM snapshot) s LEFT JOIN elig e ON e.day = s.day GROUP BY s.day
