SELECT c.day AS as_of_day, u.account_id, u.iccid,
       CAST(sum(data_total) AS BIGINT) AS data_total, CAST(sum(data_up) AS BIGINT) AS data_up,
       CAST(sum(data_down) AS BIGINT) AS data_down, CAST(sum(data_rounded) AS BIGINT) AS data_rounded,
       CAST(sum(sms_count) AS BIGINT) AS sms_count, CAST(sum(voice_raw) AS BIGINT) AS voice_raw,
       CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded
FROM cyc c JOIN all_q u ON u.day + 1 BETWEEN c.start AND c.day + 1
  AND u.received_at >= CAST(c.start AS TIMESTAMP) - INTERVAL 8 HOUR
  AND u.received_at < CAST(c.day + 1 AS TIMESTAMP) - INTERVAL 8 HOUR
GROUP BY c.day, u.account_id, u.iccid
