SELECT u.day, m.customer_name, CAST(count(DISTINCT u.iccid) AS BIGINT) AS cards,
       CAST(sum(u.data_rounded) AS BIGINT) AS data_rounded, CAST(sum(u.sms_count) AS BIGINT) AS sms_count,
       CAST(sum(u.voice_rounded) AS BIGINT) AS voice_rounded
FROM all_q u
LEFT JOIN (SELECT DISTINCT s.day, s.account_id, d.customer_name
           FROM (SELECT DISTINCT day, account_id, operator_id FROM snapshot) s
           JOIN (SELECT DISTINCT customer_name, operator_id FROM directory) d ON d.operator_id = s.operator_id) m
  ON m.day = u.day AND m.account_id = u.account_id
GROUP BY u.day, m.customer_name
