SELECT day, account_id, CAST(count(DISTINCT iccid) AS BIGINT) AS cards,
       CAST(sum(data_total) AS BIGINT) AS data_total, CAST(sum(data_up) AS BIGINT) AS data_up,
       CAST(sum(data_down) AS BIGINT) AS data_down, CAST(sum(data_rounded) AS BIGINT) AS data_rounded,
       CAST(sum(sms_count) AS BIGINT) AS sms_count, CAST(sum(voice_raw) AS BIGINT) AS voice_raw,
       CAST(sum(voice_rounded) AS BIGINT) AS voice_rounded
FROM all_q GROUP BY day, account_id
