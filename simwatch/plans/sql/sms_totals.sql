SELECT day, account_id, iccid, CAST(count(*) AS BIGINT) AS sms_count FROM q_sms GROUP BY day, account_id, iccid
