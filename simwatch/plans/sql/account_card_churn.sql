-- Cards joining and leaving each account from one day to the next.
, churn_active AS (SELECT DISTINCT account_id, iccid, day FROM all_q),
churn_days AS (SELECT day, day = (SELECT min(day) FROM days) AS first_day FROM days)
SELECT a.account_id, d.day,
       CAST(count(DISTINCT a.iccid) FILTER (WHERE a.day = d.day) AS BIGINT) AS active_cards,
       CASE WHEN NOT d.first_day THEN CAST(count(DISTINCT a.iccid) FILTER (
         WHERE a.day = d.day AND NOT EXISTS (SELECT 1 FROM churn_active p WHERE p.account_id IS NOT DISTINCT FROM a.account_id
                                             AND p.iccid = a.iccid AND p.day = d.day - 1)) AS BIGINT) END AS new_cards,
       CASE WHEN NOT d.first_day THEN CAST(count(DISTINCT a.iccid) FILTER (
         WHERE a.day = d.day - 1 AND NOT EXISTS (SELECT 1 FROM churn_active t WHERE t.account_id IS NOT DISTINCT FROM a.account_id
                                                 AND t.iccid = a.iccid AND t.day = d.day)) AS BIGINT) END AS gone_cards
FROM churn_days d JOIN churn_active a ON a.day = d.day OR a.day = d.day - 1
GROUP BY a.account_id, d.day, d.first_day
HAVING count(*) FILTER (WHERE a.day = d.day) > 0
    OR count(*) FILTER (WHERE a.day = d.day - 1 AND NOT EXISTS (
         SELECT 1 FROM churn_active t WHERE t.account_id IS NOT DISTINCT FROM a.account_id AND t.iccid = a.iccid AND t.day = d.day)) > 0
